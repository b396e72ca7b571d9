"""Generated web pages with a known article, to train the extractor on.

The pages are made up: random words in layouts that sites commonly use.  Every word of
the article ends with a dagger, by which the trainer tells it from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

ARTICLES = [
    "<article>{}</article>",
    "<main>{}</main>",
    "<main><article>{}</article></main>",
    '<div class="content">{}</div>',
    '<div id="main-content"><div class="post-body">{}</div></div>',
    '<div class="entry">{}</div>',
    "<section>{}</section>",
    '<div class="story text">{}</div>',
    "<div>{}</div>",
]
# What surrounds an article: {short} is a few words, {links} a list of links, {long} a paragraph.
SURROUNDINGS = [
    "<nav><ul>{links}</ul></nav>",
    '<div class="menu">{links}</div>',
    '<ul class="breadcrumb">{links}</ul>',
    "<header><h1>{short}</h1><p>{short}</p></header>",
    '<div id="header">{short}</div>',
    "<footer>&copy; {short}. {long}</footer>",
    '<div class="footer"><p>{short}</p>{links}</div>',
    "<aside><h3>{short}</h3><p>{long}</p></aside>",
    '<div class="sidebar"><h3>{short}</h3><ul>{links}</ul></div>',
    '<div class="related"><h2>{short}</h2>{links}</div>',
    '<div class="ad">{long}</div>',
    '<div class="ad">{short}</div>',
    '<div id="banner" class="sponsored"><p>{long}</p></div>',
    '<div class="cookie-notice"><p>{long}</p></div>',
    '<div class="alert">{short}</div>',
    "<form><p>{short}</p><input><label>{short}</label></form>",
    '<div class="newsletter"><p>{long}</p></div>',
    '<div class="comments"><h3>{short}</h3><div class="comment"><p>{long}</p></div><div class="comment"><p>{long}</p></div></div>',
    '<section id="comments"><article class="comment"><p>{long}</p></article></section>',
    '<div class="share">{links}</div>',
]


def labelled_pages(count: int, seed: int) -> Iterator[str]:
    """``count`` pages with surroundings before, after and within the article."""
    rng = Random(seed)

    def words(least: int, most: int, mark: str = "") -> str:
        text = []
        for _ in range(rng.randint(least, most)):
            text.append("".join(rng.choice("aeinorstlu") for _ in range(rng.randint(2, 9))) + mark)
            if rng.random() < 0.12:
                text[-1] += "."
        return " ".join(text) + "."

    def around() -> str:
        parts = {"short": words(2, 8), "long": words(8, 90)}
        parts["links"] = "".join(f'<li><a href="/{i}">{words(1, 4)}</a></li>' for i in range(rng.randint(3, 12)))
        return rng.choice(SURROUNDINGS).format(**parts)

    def block() -> str:
        kind = rng.random()
        if kind < 0.75:
            return f"<p>{words(1, 120, chr(0x2020))}</p>"
        if kind < 0.8:
            return f'<p>{words(3, 60, chr(0x2020))} <a href="/x">{words(1, 5, chr(0x2020))}</a></p>'
        if kind < 0.87:
            return f"<h2>{words(1, 8, chr(0x2020))}</h2>"
        if kind < 0.93:
            return "<ul>" + "".join(f"<li>{words(2, 15, chr(0x2020))}</li>" for _ in range(rng.randint(2, 8))) + "</ul>"
        if kind < 0.96:
            return f"<blockquote>{words(5, 50, chr(0x2020))}</blockquote>"
        return f"<p><b>{words(3, 60, chr(0x2020))}<br>"

    for _ in range(count):
        blocks = [block() for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 30]))]
        if rng.random() < 0.7:
            blocks.insert(0, f"<h1>{words(2, 10, chr(0x2020))}</h1>")
        if rng.random() < 0.3:
            blocks.insert(rng.randint(0, len(blocks)), around())
        before, after = ("".join(around() for _ in range(rng.randint(0, 4))) for _ in range(2))
        body = before + rng.choice(ARTICLES).format("".join(blocks)) + after
        if rng.random() < 0.3:
            body = f'<div class="{rng.choice(["wrapper", "page", "container", "site"])}">{body}</div>'
        yield f"<html><head><title>{words(2, 8)}</title></head><body>{body}</body></html>"
