"""A small labelled seed dataset of synthetic pages in common website layouts.

The classifier ignores the words themselves, so they are random filler. Hand-labelled pages can extend
or replace this dataset.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from policyrisk.sources.tables import create_small_dataframe

# How a layout marks up its sections: HTML5 tags, class names, unlabelled containers, or no containers.
STYLES = ("semantic", "semantic", "named", "named", "anonymous", "table", "flat")
SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
}


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 700, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``(html, main_text)`` rows. The output is deterministic for a given seed."""
    rng = Random(seed)
    pages = [
        _SyntheticPage(rng, STYLES[i % len(STYLES)]).page() for i in range(n_pages)
    ]
    return create_small_dataframe(spark, pages, "html string, main_text string")


class _SyntheticPage:
    def __init__(self, rng: Random, style: str):
        self.random = rng
        self.style = style
        self.main = []
        self.is_marked = style in ("semantic", "named")

    def page(self) -> tuple[str, str]:
        """Generate the page and return its HTML and main text."""
        if self.random.random() < 0.05:
            tags = self.random.choices(["p", "div"], k=self.random.randint(1, 2))
            fragment = "".join(self._main(tag, 3, 200) for tag in tags)
            return fragment, "\n".join(self.main)
        top = [
            self._maybe(0.7, self._header),
            self._maybe(0.7, self._menu),
            self._maybe(0.4, self._notice),
        ]
        article = self._maybe(0.95, self._story)
        middle = [
            article,
            self._maybe(0.6, self._sidebar),
            self._maybe(0.5, self._advert),
        ]
        self.random.shuffle(middle)
        if self.style == "table":
            middle = [
                "<table><tr>",
                *(f"<td>{section}</td>" for section in middle),
                "</tr></table>",
            ]
        bottom = [self._maybe(0.5, self._discussion), self._maybe(0.3, self._form)]
        bottom.append(self._maybe(0.7, self._footer))
        return f"<html><body>{''.join(top + middle + bottom)}</body></html>", "\n".join(
            self.main
        )

    def _maybe(self, probability: float, builder) -> str:
        return builder() if self.random.random() < probability else ""

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self.random.random())
        return " ".join(f"{self.random.getrandbits(24):x}" for _ in range(n_words))

    def _part(self, name: str, content: str) -> str:
        if self.style == "semantic" and name in SEMANTIC_TAGS:
            return f"<{SEMANTIC_TAGS[name]}>{content}</{SEMANTIC_TAGS[name]}>"
        if self.style == "flat":
            return f"{content}<hr>"
        name = name if self.is_marked else f"c{self.random.randrange(1000)}"
        return f'<div class="{name}">{content}</div>'

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 2) -> str:
        links = [self._link(max_words) for _ in range(self.random.randint(3, 7))]
        if self.random.random() < 0.3:
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"

    def _header(self) -> str:
        site_name = self.random.choice(
            [f"<h1>{self._link(3)}</h1>", f"<div>{self._words(1, 3)}</div>"]
        )
        return self._part(
            "header",
            site_name + self._maybe(0.5, lambda: f"<div>{self._words(3, 12)}</div>"),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        words = self._words(8, 50 if self.is_marked else 16)
        return self._part("cookie-notice", f"<div>{words} {self._link(3)}</div>")

    def _advert(self) -> str:
        is_plain_text = self.is_marked and self.random.random() < 0.7
        tag = self.random.choice(["div", "p"]) if is_plain_text else "div"
        return self._part(
            "ad",
            f"<{tag}>{self._words(2, 60) if is_plain_text else self._link(12)}</{tag}>",
        )

    def _sidebar(self) -> str:
        about = self._maybe(
            0.6 * (self.style != "flat"), lambda: f"<p>{self._words(8, 60)}</p>"
        )
        return self._part(
            "sidebar", f"<h3>{self._words(1, 3)}</h3>{self._links(9)}{about}"
        )

    def _discussion(self) -> str:
        comments = (
            self._part(
                "comment",
                f"<div>{self._link(2)} {self._words(2, 4)}</div><p>{self._words(2, 120)}",
            )
            for _ in range(self.random.randint(1, 5))
        )
        title = self._maybe(
            1 if self.style == "flat" else 0.5, lambda: "<h3>Comments</h3>"
        )
        return self._part("comments", title + "".join(comments))

    def _form(self) -> str:
        return f"<form><p>{self._words(4, 30)}</p><label>{self._words(1, 3)}</label><input></form>"

    def _footer(self) -> str:
        tag = "div" if self.style == "flat" else self.random.choice(["div", "p"])
        return self._part(
            "footer",
            self._maybe(0.6, self._links) + f"<{tag}>{self._words(4, 30)}</{tag}>",
        )

    def _main(
        self, tag: str, min_words: int, max_words: int, link_probability: float = 0.0
    ) -> str:
        """Generate and record a block of main text. Only a paragraph can consist entirely of link text."""
        words = self._words(min_words, max_words).split()
        self.main.append(" ".join(words))
        if len(words) > 2 and self.random.random() < link_probability:
            n_link_words = min(
                self.random.randint(1, 12),
                len(words) if tag == "p" else len(words) * 3 // 4,
            )
            words[-n_link_words:] = [
                f'<a href="/">{" ".join(words[-n_link_words:])}</a>'
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _several(self, tag: str, max_words: int) -> str:
        return "".join(
            self._main(tag, 1, max_words, 0.2) for _ in range(self.random.randint(2, 4))
        )

    def _related(self) -> str:
        links = self._links(9)
        return self._part("related", links) if self.random.random() < 0.5 else links

    def _passage(self, paragraph_tag: str) -> str:
        weighted_builders = [
            (12, lambda: self._main(paragraph_tag, 10, 250, 0.3)),
            (5, lambda: self._main(paragraph_tag, 1, 10, 0.3)),
            (
                2,
                lambda: self._main("h2", 1, 9) + self._main(paragraph_tag, 3, 150, 0.3),
            ),
            (1, lambda: f"<ul>{self._several('li', 20)}</ul>"),
            (1, lambda: self._main(self.random.choice(["blockquote", "pre"]), 2, 60)),
            (0.5, lambda: f"<table><tr>{self._several('td', 4)}</tr></table>"),
            (1, self._advert),
            (self.is_marked, self._related),
        ]
        weights, builders = zip(*weighted_builders)
        return self.random.choices(builders, weights)[0]()

    def _story(self) -> str:
        headline = self._maybe(0.9, lambda: self._main("h1", 1, 14))
        if self.is_marked:
            headline = (
                self._maybe(0.1, lambda: f'<a href="/">{headline}</a>') or headline
            )
            headline += self._maybe(
                0.3, lambda: self._part("byline", self._words(2, 8))
            )
        if self.style == "semantic" and self.random.random() < 0.3:
            headline = f"<header>{headline}</header>"
        tag = "div" if self.style != "flat" and self.random.random() < 0.2 else "p"
        body = self._main(tag, 1 if self.is_marked else 30, 200)
        for _ in range(self.random.randint(0 if self.is_marked else 2, 12)):
            body += self._passage(tag)
        body += self._maybe(0.3, self._related)
        if self.style in ("named", "anonymous") and self.random.random() < 0.3:
            return f"<div>{headline}{self._part('post', body)}</div>"
        return self._part("post", headline + body)
