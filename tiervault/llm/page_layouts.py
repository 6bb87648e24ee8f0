"""Labelled pages for learning where a page's main text stands.

``labelled_pages`` lays invented words out as sites do: the article in one of many kinds of
container, around it menus, notices, adverts, forms, side columns and reader comments. Which block
belongs to the article is known by construction. The names below are those that sites commonly
give such parts. Half of the pages lose them: their elements are plain ones, often table cells, with invented names.
"""

from __future__ import annotations

import random
import re

_SYLLABLES = "an be cor de er fi gal ho in jo ka lum mi no or pe qua re sta tu ul ve wo xi za ent ion ly".split()

_MAIN = (
    "<article>", "<main>", "<main><article>", '<div class="content">', '<div id="content">', '<div class="post">',
    '<div class="entry-content">', '<div class="article-body">', '<section class="story">', '<div class="post-content">',
    '<div id="main">', '<div role="main">', '<div class="text">', '<article class="post">', "<div>", "<section>", "<td>",
    '<div class="page-content">', '<div class="body-text">', '<div class="article">',
)
_LINK_LISTS = (
    "<nav>", '<ul class="menu">', '<div class="navigation">', '<div id="nav">', '<div class="breadcrumbs">',
    '<div class="pagination">', '<div role="navigation">', '<div class="tags">', '<ul class="links">', '<div class="navbar">',
)
_ASIDES = (
    "<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="related">', '<div class="widget">',
    '<section class="recommended">', '<div class="side-column">', '<div class="popular">', '<div role="complementary">',
    '<div class="trending">', '<div class="more-stories">',
)
_NOTICES = (
    '<div class="cookie-notice">', '<div class="cookies">', '<div id="consent">', '<div class="notice">', '<div class="alert">',
    '<div class="banner">', '<div role="alert">', '<div class="popup">', '<div class="gdpr">', '<div class="modal">',
    '<div class="subscribe">', '<div class="paywall">', '<div style="display:none">', '<div role="dialog">', '<div class="disclaimer">',
)
_ADVERTS = (
    '<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div class="sponsored">',
    '<div class="promo">', '<div id="ad-top">', '<aside class="ad">', '<div class="promotion">', '<p class="sponsor">', '<ins class="adsbygoogle">',
)
_COMMENTS = (
    '<div class="comments">', '<section id="comments">', '<ol class="comment-list">', '<div class="comment">', '<div id="disqus">',
    '<section class="discussion">', '<div class="replies">', '<div class="reviews">', '<ul class="responses">', '<div class="user-comments">',
)
_HEADS = ("<header>", '<div class="header">', '<div id="header">', '<div class="masthead">', '<div class="topbar">', '<div role="banner">')
_FEET = ("<footer>", '<div class="footer">', '<div id="footer">', '<div class="copyright">', '<div role="contentinfo">', '<div class="legal">')
_FORMS = ('<form class="search">', "<form>", '<div class="newsletter"><form>', '<div class="login"><form>', '<fieldset class="signup">')
_NEUTRAL = ('<div class="container">', '<div class="row">', '<div class="wrapper">', '<div id="page">', "<div>", "<section>", '<div class="inner">')


def _closed(opening: str) -> str:
    """The end tags for a run of start tags."""
    return "".join(f"</{part.split()[0].rstrip('>')}>" for part in reversed(opening.split("<")[1:]))


class _Page:
    """``plain`` pages lose their names later, so their text has to tell the article: it is the longest part."""

    def __init__(self, rng: random.Random, plain: bool = False):
        self.rng, self.plain, self.main = rng, plain, set()

    def words(self, least: int, most: int) -> str:
        made = ["".join(self.rng.choices(_SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(self.rng.randint(least, most))]
        return " ".join(w + self.rng.choice(["", "", "", "", ",", "."]) for w in made).capitalize()

    def links(self) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{self.words(1, 3)}</a></li>' for _ in range(self.rng.randint(2, 7))) + "</ul>"

    def prose(self, least: int = 1, most: int = 3) -> str:
        """Paragraphs of any length, so that length alone does not tell the article."""
        return "".join(f"<p>{self.words(2, 60)}.</p>" for _ in range(self.rng.randint(least, most)))

    def article(self) -> str:
        """Prose, or in a third of the pages tables, code and other text without sentences."""
        out = []
        title = self.words(1, 12)
        joint, stop = self.rng.choice([(" ", ".")] * 4 + [(" | ", ""), ("; ", " 12")])
        out.append(self.rng.choice([f"<h1>{title}</h1>", f"<header><h1>{title}</h1></header>", f"<h2>{title}</h2>"]))
        self.main.add(title)
        for _ in range(self.rng.randint(4, 14) if self.plain else self.rng.randint(1, 12)):
            least, most = self.rng.choice([(1, 4), (8, 30), (20, 90), (20, 90)]) if self.plain else (1, self.rng.choice([4, 20, 90]))
            text = self.words(least, most).replace(" ", joint) + stop
            tag = self.rng.choice(["p"] * 12 + ["h2", "h3", "blockquote", "li", "pre", "div", "td", "figcaption", "dd"])
            wrap = {"li": ("<ul>", "</ul>"), "td": ("<table><tr>", "</tr></table>"), "figcaption": ("<figure>", "</figure>"), "dd": ("<dl>", "</dl>")}
            before, after = wrap.get(tag, ("", ""))
            out.append(f"{before}<{tag}>{text}</{tag}>{after}")
            self.main.add(text)
            if self.rng.random() < 0.12:
                out.append(self.other(self.rng.choice([_ADVERTS, _ASIDES, _NOTICES, _FORMS, ('<div class="share">', '<div class="social">')])))
        if self.rng.random() < 0.15:
            out.append(self.other(_COMMENTS))
        if self.rng.random() < 0.1:
            out.append(f"<footer>{self.links()}</footer>")
        return "".join(out)

    def other(self, names: tuple[str, ...]) -> str:
        opening = self.rng.choice(names)
        if names is _FORMS:
            inner = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>"
        elif names is _LINK_LISTS:
            inner = self.links()
        elif names is _COMMENTS:
            who = self.rng.choice(["<b>{}</b>", "<h5>{}</h5>", "<div>{}</div>", ""])
            item = self.rng.choice(["<li>{}</li>", '<div class="comment">{}</div>', "{}"])
            said = [who.format(self.words(1, 2)) + self.prose(1, 1 if self.plain else 2) for _ in range(self.rng.randint(2, 6))]
            inner = "".join(item.format(text) for text in said)
            inner = f"<h3>{self.words(1, 3)}</h3>" * self.rng.randint(0, 1) + inner
        elif names is _FEET and self.rng.random() < 0.5:
            inner = self.rng.choice(["{}", "<p>{}</p>", "{}" + self.links()]).format(f"\N{COPYRIGHT SIGN} 2026 {self.words(1, 8)}")
        elif names is _NOTICES and self.rng.random() < 0.5:
            inner = f"<p>{self.words(4, 25)}.</p><button>{self.words(1, 2)}</button>"
        else:
            title = self.rng.choice(["<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>", "<b>{}</b>"]).format(self.words(1, 4))
            kinds = [self.links(), self.words(2, 25), title + self.links()]
            inner = self.rng.choice(kinds if self.plain else [*kinds, self.prose(), title + self.prose()])
        return opening + inner + _closed(opening)


_TELLING_TAG = re.compile(r"<(/?)(?:article|main|nav|aside|header|footer|section|ins)\b")
_NAME = re.compile(r'(class|id|role)="([^"]*)"')


def _without_names(html: str, page: _Page) -> str:
    """The page with plain elements instead of telling ones, and an invented name for each name."""
    plain, known = page.rng.choice(["div", "div", "section"]), {}

    def renamed(m: re.Match) -> str:
        return f'class="{known.setdefault(m[2], page.words(1, 2).lower().strip(".,"))}"'

    return _NAME.sub(renamed, _TELLING_TAG.sub(rf"<\1{plain}", html))


def labelled_pages(n: int, seed: int = 11) -> list[tuple[str, set[str]]]:
    """``n`` pages as HTML, each with the texts of its article's blocks."""
    pages = []
    for k in range(n):
        page = _Page(rng := random.Random(seed * 1_000_003 + k), k % 2 == 1)
        around = [(_HEADS, 0.5), (_LINK_LISTS, 0.7), (_NOTICES, 0.4), (_ADVERTS, 0.5), (_ASIDES, 0.3)]
        below = [(_COMMENTS, 0.4), (_ASIDES, 0.4), (_ADVERTS, 0.2), (_FORMS, 0.3), (_LINK_LISTS, 0.2), (_NOTICES, 0.2), (_FEET, 0.8)]
        main = rng.choice(_MAIN)
        shell = rng.choice(_NEUTRAL) if rng.random() < 0.6 else ""
        body = [page.other(names) for names, share in around if rng.random() < share]
        body.append(main + page.article() + _closed(main))
        body += [page.other(names) for names, share in below if rng.random() < share]
        html = f"{shell}{''.join(body)}{_closed(shell)}"
        if page.plain:
            if rng.random() < 0.3:
                html = "<table><tr>" + "".join(f"<td>{part}</td>" for part in body) + "</tr></table>"
            html = _without_names(html, page)
        pages.append((f"<html><body>{html}</body></html>", page.main))
    return pages
