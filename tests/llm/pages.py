"""Synthetic web pages with known article text and varying amounts of semantic markup."""

import random

from tests.llm.support import random_text

STYLES = ("semantic", "labelled", "opaque", "bare", "table")
_TAGS = {
    "header": "header",
    "menu": "nav",
    "post": "article",
    "sidebar": "aside",
    "footer": "footer",
}


def generate_random_page(style: str, seed: int) -> tuple[str, str]:
    """Return an HTML page with random boilerplate, and its expected article text."""
    rng = random.Random(seed)

    def random_words(min_words: int, max_words: int) -> str:
        return random_text(rng, rng.randint(min_words, max_words))

    def maybe_include(markup: str) -> str:
        return markup * rng.randint(0, 1)

    def wrap(kind: str, inner_html: str) -> str:
        tag = _TAGS.get(kind, "div") if style == "semantic" else "div"
        css_class = {
            "semantic": kind,
            "labelled": kind,
            "opaque": f"c{sum(kind.encode())}",
        }.get(style)
        return (
            f"<{tag} class={css_class}>{inner_html}</{tag}>"
            if css_class
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def random_links() -> str:
        return (
            "<ul>"
            + "".join(
                f"<li><a href=/x>{random_words(1, 4)}</a>"
                for _ in range(rng.randint(4, 9))
            )
            + "</ul>"
        )

    blocks = [
        (rng.choice(["h1", "h1", "h2"]), random_words(3, 9)),
        ("p", random_words(30, 80)),
    ]
    for _ in range(rng.randint(1, 8)):
        blocks += rng.choice(
            [[], [], [("h3", random_words(2, 5))], [("li", random_words(2, 9))] * 2]
        ) + [("p", random_words(3, 120))]
    markup = [f"<{tag}>{text}</{tag}>" for tag, text in blocks]
    markup.insert(
        rng.randint(2, len(markup)),
        maybe_include(wrap("advert", f"<a href=/buy>{random_words(4, 12)}</a>")),
    )
    article = wrap(
        "post",
        markup[0]
        + rng.choice(["".join(markup[1:]), wrap("text", "".join(markup[1:]))]),
    )

    comments = [
        wrap("comment", f"<b>{random_words(1, 2)}</b><p>{random_words(5, 90)}</p>")
        for _ in range(rng.randint(1, 12))
    ]
    columns = [
        article
        + maybe_include(
            wrap(
                "comments",
                maybe_include(f"<h3>{random_words(1, 2)}</h3>") + "".join(comments),
            )
        )
    ]
    columns.insert(
        rng.randint(0, 1),
        maybe_include(
            wrap(
                "sidebar",
                f"<h3>{random_words(1, 2)}</h3><p>{random_words(9, 60)}</p>{random_links()}",
            )
        ),
    )
    content = (
        "<table><tr><td>" + "<td>".join(columns) + "</table>"
        if style == "table"
        else "".join(columns)
    )
    header = wrap(
        "header",
        maybe_include(f"<h1>{random_words(1, 2)}</h1>") + wrap("menu", random_links()),
    )
    notice = maybe_include(
        wrap("notice", f"<p>{random_words(10, 50)}</p><button>OK</button>")
    )
    page = (
        header
        + notice
        + rng.choice([content, wrap("row", content)])
        + wrap("footer", f"<p>{random_words(5, 50)}</p>")
    )
    return f"<html><body>{rng.choice([page, wrap('page', page)])}", "\n\n".join(
        text for _, text in blocks
    )
