"""Made-up web pages in which the main text is marked, to train the extraction on.

An element with ``data-main="1"`` holds main text, also in the elements within
it, up to one with ``data-main="0"``.
"""

from __future__ import annotations

import random

#: Parts around an article: the elements and names that sites commonly use for them.
AROUND = {
    "menu": ("nav div ul", "nav menu navbar navigation topnav main-menu breadcrumb breadcrumbs toc pagination pager tabs skip-links"),
    "header": ("header div", "header masthead site-header branding logo top-bar page-header hero-bar"),
    "footer": ("footer div", "footer site-footer bottom copyright colophon legal imprint credits"),
    "sidebar": ("aside div section td", "sidebar aside widget related recommended trending popular more-stories rail secondary tags teaser"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored sponsor promo promotion banner-ad adsense ad-slot dfp"),
    "notice": ("div section dialog aside p", "cookie cookies consent notice alert banner gdpr popup modal overlay message warning paywall"),
    "form": ("form div section", "form newsletter subscribe signup login search search-form contact feedback register poll"),
    "comments": ("section div ol", "comments comment comment-list disqus responses replies discussion respond reviews user-comments"),
    "share": ("div ul", "share social sharing follow-us social-links buttons toolbar print actions"),
}
MAIN = ("content main article post entry-content post-content article-body story-body text page-content main-content body-text story hentry "
        "prose markdown-body").split()
OTHER = "row col container wrapper inner grid box clearfix block section left right group item layout".split()


class _Writer:
    def __init__(self, seed: int):
        self.pick = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        syllables = "an be co di er fa gu he in ko la mi no or pe ra se ti un vo é ä ción".split()
        return " ".join("".join(self.pick.choices(syllables, k=self.pick.randrange(1, 4))) for _ in range(self.pick.randint(low, high)))

    def sentences(self, most: int) -> str:
        if self.pick.random() < 0.15:
            return self.words(1, 30 * most)
        return " ".join(self.words(1, 18).capitalize() + self.pick.choice("...?!") for _ in range(self.pick.randint(1, most)))

    def element(self, tag: str, inside: str, names: str = "", main: str = "") -> str:
        """An element, named after ``names`` mostly, plainly or not at all otherwise."""
        name = self.pick.choice([names, names, names, f"{names} {self.pick.choice(OTHER)}", self.pick.choice(OTHER), ""]) if names else ""
        attribute = f' {self.pick.choice(["class", "class", "id"])}="{name}"' if name.strip() else ""
        return f"<{tag}{attribute}{main}>{inside}</{tag}>"

    def links(self, count: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{self.words(1, 5)}</a></li>' for _ in range(count)) + "</ul>"

    def around(self, kind: str) -> str:
        """A part that is no main text."""
        pick, (tags, names) = self.pick, AROUND[kind]
        short = f"<p>{self.sentences(2)}</p>"
        inside = {
            "menu": lambda: self.links(pick.randint(1, 9)),
            "header": lambda: pick.choice([f"<h1><a href='/'>{self.words(1, 3)}</a></h1>", f"<div>{self.words(1, 4)}</div>"]) + pick.choice(["", short, self.links(4)]),
            "footer": lambda: f"&copy; {self.words(1, 3)} &middot; {self.sentences(2)}" + pick.choice(["", self.links(5), short]),
            "sidebar": lambda: f"<h3>{self.words(1, 3)}</h3>" + pick.choice([self.links(6), short + short, self.links(2) + short]),
            "advert": lambda: pick.choice([self.sentences(3), short, f"<a href='/x'>{self.words(2, 9)}</a>"]),
            "notice": lambda: pick.choice([self.sentences(3), short]) + pick.choice(["", f"<button>{self.words(1, 2)}</button>"]),
            "form": lambda: pick.choice([short, self.words(1, 6), f"<h3>{self.words(1, 4)}</h3>{short}"]) + "<input name=q><button>ok</button>",
            "comments": lambda: f"<h3>{self.words(1, 3)}</h3>" + "".join(
                pick.choice(["<div class=comment>{}</div>", "<article>{}</article>", "<li>{}</li>", "<div>{}</div>"]).format(
                    f"<div>{self.words(1, 3)}</div><p>{self.sentences(5)}</p>") for _ in range(pick.randint(1, 6))),
            "share": lambda: pick.choice([self.links(4), f"<a href='/x'>{self.words(1, 2)}</a> " * 3]),
        }[kind]()
        tag = pick.choice(tags.split())
        name = pick.choice(names.split())
        if tag in ("div", "td", "ul", "ol", "p", "section"):  # only the name tells what it is
            return f'<{tag} {pick.choice(["class", "id"])}="{name}{pick.choice(["", "", " " + pick.choice(OTHER)])}" data-main="0">{inside}</{tag}>'
        return self.element(tag, inside, name, ' data-main="0"')

    def article(self) -> str:
        pick, parts = self.pick, []
        if pick.random() < 0.6:
            parts.append(f"<h{pick.choice('112')}>{self.words(1, 12)}</h1>")
        for _ in range(pick.choice([1, 2, 5, 9, 25])):
            parts.append(pick.choices([
                lambda: f"<p>{self.sentences(pick.choice([1, 3, 8, 30]))}</p>",
                lambda: f"<p>{self.words(1, 2).capitalize()}.</p>",
                lambda: f"<p><b>{self.sentences(pick.choice([2, 20]))}<br>",
                lambda: "<h{0}>{1}</h{0}><p>{2}</p>".format(pick.choice("2234"), self.words(1, 6), self.sentences(5)),
                lambda: f"<p>{self.words(3, 9)} <a href='/x'>{self.words(1, 5)}</a> {self.sentences(3)}</p>",
                lambda: pick.choice(["<ul>{}</ul>", "<ol>{}</ol>"]).format("".join(f"<li>{self.words(1, 15)}</li>" for _ in range(4))),
                lambda: f"<blockquote><p>{self.sentences(2)}</p></blockquote>",
                lambda: f"<table><tr><th>{self.words(1, 2)}</th></tr><tr><td>{self.words(1, 4)}</td></tr></table>",
                lambda: f"<figure><img src=x><figcaption>{self.words(2, 9)}</figcaption></figure>",
                lambda: f"<pre>{self.words(3, 20)}</pre>",
                lambda: f"{self.sentences(4)}<br><br>",
                lambda: f"<div>{self.sentences(4)}</div>",
                lambda: self.around(pick.choice(["advert", "share", "sidebar", "notice", "form"])),
            ], [12, 4, 2, 3, 3, 2, 1, 1, 1, 1, 1, 2, 2])[0]())
        if pick.random() < 0.15:
            parts.append(self.around("comments"))
        return "".join(parts)

    def page(self) -> str:
        pick, inside = self.pick, self.article()
        if pick.random() < 0.08:  # nothing around it
            return f'<body data-main="1">{inside}'
        body = self.element(pick.choice("article article div div section main td".split()), inside, pick.choice(MAIN), ' data-main="1"')
        if pick.random() < 0.3:
            body = self.element(pick.choice(["main", "div", "section"]), body, pick.choice(MAIN + OTHER), ' data-main="1"')
        before = [self.around(k) for k in ("notice", "header", "menu", "advert", "share", "form") if pick.random() < 0.45]
        after = [self.around(k) for k in ("sidebar", "comments", "share", "advert", "form", "notice", "footer") if pick.random() < 0.4]
        pick.shuffle(before)
        body = "".join([*before, body, *after])
        if pick.random() < 0.2:
            body = pick.choice(["<div class=wrapper>{}</div>", "<div id=page>{}</div>", "<form action=x>{}</form>"]).format(body)
        return f"<html><head><title>{self.words(2, 6)}</title></head><body>{body}</body></html>"


def example_pages(count: int = 1000, seed: int = 1) -> list[str]:
    """Pages of many layouts; the same ones for the same arguments."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
