"""Generate labelled HTML pages by embedding known articles in randomized layouts and boilerplate.

The few labelled pages in a crawl tend to share one site's layout, which an extractor would overfit to. Synthetic labels
are correct by construction and independent of the markup: every tag and class name also appears in misleading contexts.
"""

import html
import random
from collections.abc import Callable, Sequence
from string import ascii_lowercase

# CSS class names and ids used by common CMSs and embedded services, keyed by page component.
_CLASS_NAMES = {
    "frame": """container wrapper page site layout row col-md-8 inner has-sidebar with-nav sidebar-layout no-ads
        comments-open page-with-header""",
    "content": "content main post entry story article-body entry-content post-text main-content text",
    "menu": "nav navbar menu main-menu top-links site-navigation breadcrumbs tabs pagination",
    "masthead": "header site-header masthead banner branding top-bar",
    "notice": "cookie-notice consent modal popup alert paywall-banner",
    "advert": "ad ads ad-slot advert advertisement sponsored promo adsbygoogle dfp-unit outbrain taboola",
    "sidebar": "sidebar widget widget-area rail side-column about-box",
    "teasers": "related related-posts recommended more-stories popular teaser-list",
    "sharing": "share social-links sharing toolbar post-tags",
    "byline": "byline meta author entry-meta dateline",
    "form": "newsletter subscribe search-form login signup",
    "comments": "comments comment-list disqus_thread discussion responses replies fb-comments",
    "footer": "footer site-footer colophon copyright legal bottom",
}


class Layout:
    """Builder for one random page. ``filler_words`` is the vocabulary used to generate boilerplate text."""

    def __init__(self, seed: int, filler_words: Sequence[str]):
        self._draw = random.Random(seed)
        self._filler = filler_words
        self._is_semantic, self._is_named = self._chance(0.55), self._chance(0.8)
        [self._paragraph] = self._draw.choices(
            ["<p>{}</p>", "<div>{}</div>", "<hr>{}<hr>"], [8, 1, 1]
        )
        self._lines: list[str] = []

    def around(self, paragraphs: Sequence[str]) -> tuple[str, str]:
        """Return the HTML and main text of a page containing ``paragraphs`` and a random title, headings and lists."""
        main = self._article(paragraphs)
        main += self._some(
            0.25, self._sharing, self._teasers, self._comments, self._form
        )
        if self._chance(0.5):
            main = self._box(
                "content", self._some(0.15, self._menu, self._advert) + main, "main"
            )
        columns = [main, self._some(0.4, self._sidebar)]
        middle = self._maybe_framed("".join(self._draw.sample(columns, 2)))
        if self._chance(0.2):
            return middle, "\n".join(self._lines)
        top = self._some(0.6, self._masthead, self._menu) + self._some(
            0.25, self._notice, self._advert
        )
        bottom = self._some(
            0.15, self._teasers, self._advert, self._notice
        ) + self._some(0.7, self._footer)
        page = self._maybe_framed(top + middle + bottom)
        return (
            f"<body>{f'<form>{page}</form>' if self._chance(0.1) else page}</body>",
            "\n".join(self._lines),
        )

    def _article(self, paragraphs: Sequence[str]) -> str:
        header = self._some(
            0.9,
            lambda: self._kept(
                self._draw.choice(["h1"] * 6 + ["h2", "h3"]), self._words(1, 9)
            ),
        )
        has_header = self._chance(0.35)
        tag = self._draw.choice(["span", "div"])
        byline = (
            "{}"
            if has_header and self._chance(0.5)
            else f"<{tag}{self._name('byline')}>{{}}</{tag}>"
        )
        header += self._some(
            0.5 if has_header else 0.2, lambda: byline.format(self._words(1, 4))
        )
        header += self._some(0.3, lambda: self._kept("p", self._sentences(8, 30)))
        if has_header:
            header = self._box("masthead", header, "header")
        parts = []
        for paragraph in paragraphs:
            parts.append(
                self._draw.choices([self._text, self._section, self._group], [7, 2, 1])[
                    0
                ](paragraph)
            )
            parts.append(
                self._some(0.07, self._list, self._quotation, self._cited_link)
            )
            if self._is_named:
                parts.append(
                    self._some(
                        0.04,
                        self._advert,
                        self._advert,
                        self._sidebar,
                        self._form,
                        self._sharing,
                    )
                )
        body = (
            self._box("content", "".join(parts))
            if self._chance(0.3)
            else "".join(parts)
        )
        boilerplate = self._some(
            0.12 * self._is_named, self._comments, self._teasers, self._footer
        )
        markup = header + body + boilerplate
        return (
            self._box("content", markup, "article", also="frame")
            if self._chance(0.92)
            else markup
        )

    def _text(self, paragraph: str) -> str:
        words = html.escape(paragraph).split(" ")
        if len(words) > 5 and self._chance(0.3):
            words[2] = f"<a href='/'>{words[2]}</a>"
        self._lines.append(paragraph)
        inner_html = (
            f"<b>{' '.join(words)}</b>" if self._chance(0.1) else " ".join(words)
        )
        return self._paragraph.format(inner_html)

    def _section(self, paragraph: str) -> str:
        """Render an article section. Headings can cover any topic, so its id may contain a boilerplate keyword."""
        topic = self._draw.choice(
            self._draw.choice(list(_CLASS_NAMES.values())).replace("_", "-").split()
        ).split("-")[0]
        heading = f"{topic} {self._any_name()}"
        id_attr = f" id='{heading.replace(' ', '-')}'" * self._chance(0.7)
        is_wrapped = self._chance(0.5)
        tag = self._draw.choice(["section", "section", "div"])
        heading_text = (
            heading.capitalize()
            if self._chance(0.85) or not id_attr
            else self._words(1, 5)
        )
        markup = (
            self._kept("h2", heading_text, id_attr * (not is_wrapped))
            if self._chance(0.7)
            else ""
        )
        markup += self._text(paragraph)
        return f"<{tag}{id_attr}>{markup}</{tag}>" if is_wrapped else markup

    def _group(self, paragraph: str) -> str:
        """Wrap a paragraph in a div whose class name, if any, is random to mimic site-specific naming."""
        class_attr = f" class='{self._any_name()}'" * self._is_named
        return f"<div{class_attr}>{self._text(paragraph)}</div>"

    def _list(self) -> str:
        opening, item_tag, closing = self._draw.choice(
            [("<ul>", "li", "</ul>"), ("<table><tr>", "td", "</tr></table>")]
        )
        return (
            opening
            + self._repeated(lambda: self._kept(item_tag, self._words(1, 8)), 2, 4)
            + closing
        )

    def _quotation(self) -> str:
        return self._kept(
            self._draw.choice(["blockquote", "pre"]), self._sentences(5, 30)
        )

    def _cited_link(self) -> str:
        return f"<p>{self._kept('a', self._words(2, 6))}</p>"

    def _masthead(self) -> str:
        tag = self._draw.choice(["h1", "h2", "div", "a"])
        branding = f"<{tag}>{self._words(1, 3)}</{tag}>" + self._some(
            0.3, lambda: f"<p>{self._sentences(3, 12)}</p>"
        )
        return self._box("masthead", branding + self._some(0.4, self._menu), "header")

    def _menu(self) -> str:
        return self._box("menu", self._links(1, 2, self._draw.choice([1, 3, 7])), "nav")

    def _notice(self) -> str:
        return self._box(
            "notice", self._prose(4, 40) + self._some(0.5, self._button), "dialog"
        )

    def _advert(self) -> str:
        return self._box(
            "advert",
            self._prose(2, 30),
            self._draw.choice(["div", "div", "ins", "aside"]),
        )

    def _sidebar(self) -> str:
        renderers = (
            lambda: f"<h3>{self._words(1, 3)}</h3>",
            lambda: self._links(2, 8, 4),
            self._advert,
        )
        return self._box(
            "sidebar",
            self._some(0.5, *renderers) + f"<p>{self._sentences(5, 70)}</p>",
            "aside",
        )

    def _teasers(self) -> str:
        tag = self._draw.choice(["article", "div"])
        heading_tag = self._draw.choice(["h2", "h3", "span"])
        has_excerpts = self._chance(0.4)

        def render_teaser() -> str:
            excerpt = f"<p>{self._sentences(8, 25)}</p>" if has_excerpts else ""
            return f"<{tag}><{heading_tag}><a href='/'>{self._words(2, 9)}</a></{heading_tag}>{excerpt}</{tag}>"

        teasers = self._some(
            0.4, lambda: f"<h2>{self._words(1, 3)}</h2>"
        ) + self._repeated(render_teaser, 1, 3)
        return (
            self._box("teasers", teasers, "section")
            if has_excerpts or self._chance(0.6)
            else teasers
        )

    def _sharing(self) -> str:
        return (
            self._box("sharing", self._links(1, 2, 3))
            if self._chance(0.7)
            else f"{self._button()}<hr>"
        )

    def _form(self) -> str:
        fields = (
            self._some(0.5, lambda: self._prose(5, 20))
            + f"<label>{self._words(1, 3)}</label><input>"
        )
        return (
            f"<form{self._name('form')}>{fields}{self._some(0.5, self._button)}</form>"
        )

    def _comments(self) -> str:
        tag = self._draw.choice(["article", "div", "li"])

        def render_comment() -> str:
            author = self._some(0.5, lambda: f"<b>{self._words(1, 2)}</b>")
            return f"<{tag}>{author}<p>{self._sentences(4, 90)}</p></{tag}>"

        thread = (
            self._repeated(render_comment, 1, 4)
            if self._chance(0.7)
            else self._prose(4, 60)
        )
        return self._box(
            "comments",
            self._some(0.4, lambda: f"<h3>{self._words(1, 2)}</h3>") + thread,
            "section",
        )

    def _footer(self) -> str:
        legal_notice = self._paragraph.format(
            "© " * self._chance(0.6) + self._sentences(2, 25)
        )
        return self._box(
            "footer",
            self._some(0.4, lambda: self._links(1, 3, 4)) + legal_notice,
            "footer",
        )

    def _button(self) -> str:
        return f"<button>{self._words(1, 2)}</button>"

    def _links(self, min_words: int, max_words: int, max_links: int) -> str:
        tag = self._draw.choice(["li", "li", "div", "span"])
        link = "<a href='/'>{}</a> " if self._chance(0.9) else "{} "
        links = self._repeated(
            lambda: f"<{tag}>{link.format(self._words(min_words, max_words))}</{tag}>",
            1,
            max_links,
        )
        return f"<ul>{links}</ul>" if tag == "li" else links

    def _prose(self, min_words: int, max_words: int) -> str:
        return (
            f"<p>{self._sentences(min_words, max_words)}</p>"
            if self._chance(0.5)
            else self._sentences(min_words, max_words)
        )

    def _maybe_framed(self, markup: str) -> str:
        """Randomly wrap the markup in a container, which may be named after any page component."""
        return (
            self._box("frame", markup, also=self._draw.choice(list(_CLASS_NAMES)))
            if self._chance(0.5)
            else markup
        )

    def _box(
        self,
        component: str,
        markup: str,
        semantic_tag: str = "div",
        also: str | None = None,
    ) -> str:
        tag = semantic_tag if self._is_semantic and self._chance(0.9) else "div"
        attr = (
            self._name(component, also)
            if tag in ("div", "section", "ins") or self._chance(0.4)
            else ""
        )
        return (
            f"<{tag}{attr}>{markup}</{tag}>"
            if tag != "ins"
            else f"<hr><ins{attr}>{markup}</ins><hr>"
        )

    def _name(self, component: str, also: str | None = None) -> str:
        components = [component, also] if also and self._chance(0.4) else [component]
        names = " ".join(
            self._draw.choice(_CLASS_NAMES[key].split()) for key in components
        )
        return (
            f" {self._draw.choice(['class', 'class', 'id'])}='{names}'"
            if self._is_named
            else ""
        )

    def _any_name(self) -> str:
        return "".join(self._draw.choices(ascii_lowercase, k=6))

    def _kept(self, tag: str, markup: str, attributes: str = "") -> str:
        self._lines.append(html.unescape(markup))
        return f"<{tag}{attributes}>{markup}</{tag}>"

    def _sentences(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words).rstrip(".,") + "."

    def _words(self, min_words: int, max_words: int) -> str:
        return html.escape(
            " ".join(
                self._draw.choices(
                    self._filler, k=self._draw.randint(min_words, max_words)
                )
            )
        )

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self._chance(probability))

    def _repeated(
        self, render: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            render() for _ in range(self._draw.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
