"""Main text of web pages: a conditional random field over the leaf blocks of the page.

A leaf block is the text between two block-level tags.  Its features are the
tags around it, words in their class and id, and what the text looks like; the
chain learns that main text and page furniture come in runs.  Viterbi decides
all blocks of a page together.

The model is trained on labelled pages.  By default those are pages that
:func:`labelled_pages` writes from common layouts with made-up words, so the
result does not depend on the pages at hand; other labelled pages can be given.
"""

from __future__ import annotations

import random
import re
import sys
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.llm import crf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE = 1 << 13
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head iframe noscript script style svg template title".split())
#: A start tag of the second kind ends an open element of the first.
CLOSED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                            "ol p pre section table ul".split()),
             "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}), "option": frozenset({"option"}),
             "tr": frozenset({"tr"}), "td": frozenset({"td", "th", "tr"}), "th": frozenset({"td", "th", "tr"})}
#: Anything else, words included, ends a head that has no end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A leaf block: its text, the open elements around it, how much of it is links, and its label if marked."""

    text: str
    around: tuple[str, ...]
    linked: int
    main: bool


class _Blocks(HTMLParser):
    def __init__(self, mark: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.mark, self.open, self.found, self.pieces = mark, [], [], []
        self.hidden = self.links = self.linked = self.marked = 0

    def finish(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.found.append(Block(text, tuple(e[1] for e in self.open if e[0] not in INLINE), self.linked, self.marked > 0))
        self.pieces, self.linked = [], 0

    def _leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._leave_head()
        if tag not in INLINE:
            self.finish()
            for at in range(len(self.open) - 1, -1, -1):
                if tag in CLOSED_BY.get(self.open[at][0], ()):
                    self._close(at)
                    break
                if self.open[at][0] not in INLINE:
                    break
        if tag == "br":
            self.pieces.append(" ")
        if tag not in VOID:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            main = self.mark is not None and any(k == self.mark for k, _ in attrs)
            self.open.append((tag, f"{tag} {names}".lower(), main))
            self.hidden += tag in HIDDEN
            self.links += tag == "a"
            self.marked += main

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def _close(self, at: int) -> None:
        for tag, _, main in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
            self.marked -= main
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if not self.hidden:
            self.pieces.append(data)
            self.linked += len(data) * (self.links > 0)


def blocks(html: str | None, mark: str | None = None) -> list[Block]:
    """The leaf blocks of a page in order; ``mark`` names the attribute of labelled main text."""
    reader = _Blocks(mark)
    reader.feed(html or "")
    reader.close()
    reader.finish()
    return reader.found


@dataclass
class Reader:
    """A trained model with the tag features it has worked out so far."""

    model: crf.Model
    seen: dict[tuple[str, ...], list[int]] = field(default_factory=dict)


def _around(path: tuple[str, ...]) -> list[int]:
    names = [WORD.findall(element) or [element] for element in path]
    found = {f"in {word}" for element in names[-12:] for word in element} | {f"at {word}" for word in (names or [["top"]])[-1]}
    return [zlib.crc32(f.encode()) % TABLE for f in sorted(found)]


def _features(page: list[Block], seen: dict[tuple[str, ...], list[int]]) -> Iterable[list[int]]:
    for block in page:
        if block.around not in seen:
            if len(seen) > 50_000:
                seen.clear()
            seen[block.around] = _around(block.around)
        text, size = block.text, len(block.text)
        looks = (f"size {size.bit_length()}", f"links {4 * block.linked // size}", f"ends {text[-1] in '.!?:;”»'}",
                 f"sign {text[0] in '©®' or '©' in text}", "any")
        yield seen[block.around] + [zlib.crc32(f.encode()) % TABLE for f in looks]


def _chain(pages: list[list[Block]], seen: dict[tuple[str, ...], list[int]]) -> tuple[crf.Features, np.ndarray]:
    each = [f for page in pages for f in _features(page, seen)]
    first = np.array([i == 0 for page in pages for i in range(len(page))], bool)
    return crf.Features(np.array([i for f in each for i in f], np.int64), np.concatenate([[0], np.cumsum([len(f) for f in each])]).astype(np.int64)), first


#: Page layouts; {0} to {9} are texts, {p} paragraphs.  ``data-main`` marks the main text.
LAYOUTS = (
    "<nav><ul>{m}</ul></nav><div class=ad>{0}</div><article data-main><h1>{1}</h1>{p}</article><footer>&copy; {2}</footer>",
    "<header><a href=/>{3}</a><nav>{m}</nav></header><main><article data-main><h1>{1}</h1>{p}</article><aside><h3>{3}</h3><ul>{m}</ul></aside></main>"
    "<section class=comments><h3>{3}</h3><div class=comment><p>{4}</p></div><div class=comment><p>{5}</p></div></section><footer><p>{2}</p></footer>",
    "<div id=header><ul class=menu>{m}</ul></div><div class=cookie-notice><p>{0}</p><button>{3}</button></div><div id=content data-main><h1>{1}</h1>{p}</div>"
    "<div id=sidebar class=sidebar><h4>{3}</h4><p>{4}</p></div><div id=comments><p>{5}</p></div><div id=footer>{2}</div>",
    "<div class=banner role=alert>{0}</div><div class=post><div class=entry data-main><h2>{1}</h2>{p}</div><form><label>{3}</label><input><p>{4}</p></form></div>"
    "<div class=related><ul>{m}</ul></div><div class=sponsored>{5}</div><footer>{2}</footer>",
    "<nav>{m}</nav><article><div data-main><h1>{1}</h1>{p}</div><aside class=advert><p>{0}</p></aside><div data-main>{p}</div>"
    "<section id=comments class=comments><ol><li><p>{4}</p></li><li><p>{5}</p></li></ol></section></article><footer>{2}</footer>",
    "<div class=nav>{m}</div><div data-main class=text><h1>{1}</h1>{p}<ul><li>{6}</li><li>{7}</li></ul><blockquote>{8}</blockquote></div><div class=footer>{2}</div>",
    "<article data-main><h1>{1}</h1>{p}<table><tr><td>{3}</td><td>{6}</td></tr></table></article><div class=newsletter><form>{4}</form></div><div class=notice>{0}</div>",
    "<div id=menu>{m}</div><div class=article-body data-main><h1>{1}</h1>{p}</div><div class=user-comments><p>{4}</p><p>{5}</p></div><div id=footer>{2}</div>",
    "<div class=breadcrumb>{3}</div><div class=story data-main>{p}</div><div class=share>{3}</div><div id=comments class=comment-list><div class=comment><p>{4}</p>"
    "<p>{8}</p></div><div class=reply><p>{5}</p></div></div><div class=subscribe><p>{0}</p></div>",
    "<div class=promo><p>{0}</p></div><section data-main><h2>{1}</h2>{p}<h3>{3}</h3>{p}</section><section class=reviews><p>{4}</p><p>{5}</p></section><aside><p>{8}</p></aside>",
    "<main data-main>{p}</main>", "<p data-main>{9}</p>", "<div data-main><p>{9}</p>{p}</div><div class=ads>{0}</div>",
)


def labelled_pages(count: int = 400, seed: int = 3) -> list[str]:
    """Pages in common layouts with made-up words, main text marked by ``data-main``."""
    rng = random.Random(seed)

    def text(low: int, high: int) -> str:
        words = ["".join(rng.choices("aeionrstlmdcu", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(words).capitalize() + rng.choice([".", ".", "", "!", " ***"])

    def menu() -> str:
        return "".join(f"<li><a href=/x>{text(1, 3)}</a></li>" for _ in range(rng.randint(2, 8)))

    def paragraphs() -> str:
        return "".join(f"<p>{text(1, 90)}</p>" for _ in range(rng.randint(1, 7)))

    pages = []
    for i in range(count):
        page = LAYOUTS[i % len(LAYOUTS)]
        for name in re.findall(r"\{\w\}", page):
            made = menu() if name == "{m}" else paragraphs() if name == "{p}" else text(*((1, 40) if name in "{0}{2}{4}{5}{8}{9}" else (1, 9)))
            page = page.replace(name, made, 1)
        pages.append(f"<html><head><title>{text(1, 5)}</title></head><body>{page}</body></html>")
    return pages


def train(pages: Iterable[str] | None = None, mark: str = "data-main") -> Reader:
    """Learn from labelled pages; by default from :func:`labelled_pages`."""
    labelled = [b for b in (blocks(p, mark) for p in (labelled_pages() if pages is None else pages)) if b]
    seen: dict[tuple[str, ...], list[int]] = {}
    features, first = _chain(labelled, seen)
    truth = np.array([b.main for page in labelled for b in page], np.int64)
    return Reader(crf.fit(features, truth, first, TABLE, 2, rounds=60))


def main_texts(pages: list[str | None], reader: Reader) -> list[str]:
    """The main text of each page: its blocks in page order, one per line; empty if there is none."""
    found = [blocks(p) for p in pages]
    if not any(found):
        return [""] * len(pages)
    features, first = _chain(found, reader.seen)
    main = crf.best_labels(reader.model, reader.model.scores(features), first).tolist()
    out, at = [], 0
    for page in found:
        out.append("\n".join(b.text for b, keep in zip(page, main[at:at + len(page)]) if keep))
        at += len(page)
    return out


def main_text(html: Column, reader: Reader) -> Column:
    """The main text of a page as a column; null and empty pages give an empty text."""
    def apply(pages: pa.Array) -> pa.Array:
        return pa.array([t for at in range(0, len(pages), 128) for t in main_texts(pages.slice(at, 128).to_pylist(), reader)], pa.string())

    return F.arrow_udf(apply, "string")(html.cast("string"))


def extract_pages(df: DataFrame, reader: Reader | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Id, url, main ``text`` and its ``n_chars`` for every page; repeated rows are all kept."""
    text = main_text(F.col(html_col), reader or train())
    return df.select(id_col, url_col, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
