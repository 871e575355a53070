"""Main text of web pages, found by a recurrent network that labels every block.

A page is read as the sequence of its text blocks.  Each block becomes a vector
of its tag path (element and class names from the root) and of its hashed words;
a bidirectional LSTM reads the whole sequence in both directions, so that a block
is judged with all that comes before and after it.

The network is trained with numpy on page layouts that this module lays out
itself: menus, notices, sidebars, articles, comments, forms and footers in varied
markup, filled with words of the given pages.
"""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm.words import by_size
from pennant.sources.tables import read_table

PATH_SLOTS, WORD_SLOTS, HIDDEN = 128, 16, 16
INPUTS = PATH_SLOTS + WORD_SLOTS + 4
#: Layouts to train on, most pages to take their words from, and most words of a block.
LAYOUTS, WORD_PAGES, BLOCK_WORDS = 1200, 200, 200

_SKIPPED = r"script|style|noscript|template|svg|textarea|select|iframe|object|button"
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<({_SKIPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements inside a line of text; all others begin a new block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """``(tag path, text, length of linked text)`` of each block with text, in page order."""
    out, path, text, linked, in_link, at = [], [], [], 0, False, 0

    def end():
        nonlocal text, linked
        if text:
            own = " ".join(html.unescape("".join(text)).split())
            if own:
                out.append((tuple(path), own, linked))
            text, linked = [], 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            text.append(page[at : m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        name = (m.group(3) or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not m.group(2)
            elif name == "br":
                text.append(" ")
            continue
        end()
        if m.group(2):
            for i in range(len(path) - 1, -1, -1):
                if path[i].split(".")[0] == name:
                    del path[i:]
                    break
        elif name not in VOID:
            if name in ("p", "li", "td", "tr", "dt", "dd", "option") and path and path[-1].split(".")[0] == name:
                path.pop()
            kinds = " ".join(next(filter(None, g), "") for g in NAMED.findall(m.group(4))) if m.group(4) else ""
            path.append(".".join([name, *re.split(r"[\s_-]+", re.sub(r"[0-9]+", "", kinds.lower()).strip())]) if kinds.strip() else name)
    if at < len(page):
        text.append(page[at:])
    end()
    return out


@lru_cache(1 << 16)
def _slot(word: str, slots: int) -> int:
    return zlib.crc32(word.encode()) % slots


@lru_cache(1 << 14)
def _path(path: tuple[str, ...]) -> tuple[int, ...]:
    return tuple({_slot(part, PATH_SLOTS) for element in path for part in element.split(".") if part})


def vectors(page: list) -> np.ndarray:
    """One input vector per block: tag path, words, length, share of linked text, and place in the page."""
    out = np.zeros((len(page), INPUTS), dtype=np.float32)
    for i, (path, text, linked) in enumerate(page):
        out[i, list(_path(path))] = 1
        words = text.split()
        out[i, PATH_SLOTS : PATH_SLOTS + WORD_SLOTS] = np.bincount([_slot(w, WORD_SLOTS) for w in words], minlength=WORD_SLOTS) / len(words)
        out[i, -4:] = min(len(text), 2000) ** 0.5 / 20, min(linked / len(text), 1.0), len(words) / 100 if len(words) < 100 else 1.0, 1.0
    return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Input, recurrent and bias weights per direction, and the output layer."""

    parts: list[np.ndarray]

    def run(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """``x`` is (time, pages, inputs); the state stands still where ``mask`` is 0.  Returns logits."""
        hidden, memory = [], []
        for d in (0, 1):
            w, u, b = self.parts[3 * d : 3 * d + 3]
            drive = x @ w + b
            h, c, states = np.zeros((x.shape[1], HIDDEN), np.float32), np.zeros((x.shape[1], HIDDEN), np.float32), np.zeros((len(x), x.shape[1], HIDDEN), np.float32)
            for t in range(len(x)) if d == 0 else range(len(x) - 1, -1, -1):
                z, m = drive[t] + h @ u, mask[t][:, None]
                i, f, o, g = _sigmoid(z[:, :HIDDEN]), _sigmoid(z[:, HIDDEN : 2 * HIDDEN]), _sigmoid(z[:, 2 * HIDDEN : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
                c_new = f * c + i * g
                tanh_c = np.tanh(c_new)
                if keep:
                    memory.append((d, t, h, c, i, f, o, g, tanh_c))
                h, c = m * o * tanh_c + (1 - m) * h, m * c_new + (1 - m) * c
                states[t] = h
            hidden.append(states)
        both = np.concatenate(hidden, 2)
        return both @ self.parts[6] + self.parts[7], both, memory

    def gradients(self, x, mask, label):
        """Gradients of the mean logistic loss over all blocks, through time."""
        logit, both, memory = self.run(x, mask, keep=True)
        error = ((_sigmoid(logit) - label) * mask / mask.sum()).astype(np.float32)
        grads = [np.zeros_like(p) for p in self.parts]
        grads[6], grads[7] = np.tensordot(error, both, ([0, 1], [0, 1])), error.sum(keepdims=True)[0]
        into = error[:, :, None] * self.parts[6]
        dh = [np.zeros_like(into[0, :, :HIDDEN])] * 2
        dc = [np.zeros_like(into[0, :, :HIDDEN])] * 2
        for d, t, h, c, i, f, o, g, tanh_c in reversed(memory):
            m = mask[t][:, None]
            dh_t = dh[d] + into[t, :, d * HIDDEN : (d + 1) * HIDDEN]
            dc_t = m * dc[d] + m * dh_t * o * (1 - tanh_c**2)
            dz = np.concatenate([dc_t * g * i * (1 - i), dc_t * c * f * (1 - f), m * dh_t * tanh_c * o * (1 - o), dc_t * i * (1 - g**2)], 1)
            grads[3 * d] += x[t].T @ dz
            grads[3 * d + 1] += h.T @ dz
            grads[3 * d + 2] += dz.sum(0)
            dh[d], dc[d] = (1 - m) * dh_t + dz @ self.parts[3 * d + 1].T, (1 - m) * dc[d] + dc_t * f
        return grads

    def label(self, pages: list[np.ndarray], most: int = 20_000) -> list[np.ndarray]:
        """Whether each block is main text; pages of like length are run together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order, i = np.argsort([len(p) for p in pages], kind="stable"), 0
        while i < len(order):
            j = i + 1
            while j < len(order) and len(pages[order[j]]) * (j - i + 1) <= most:
                j += 1
            own = [pages[k] for k in order[i:j]]
            if len(own[-1]):
                x, mask = _padded(own)
                found = self.run(x, mask)[0] > 0
                for column, k in enumerate(order[i:j]):
                    out[k] = found[: len(pages[k]), column]
            i = j
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, p in enumerate(pages):
        x[: len(p), k], mask[: len(p), k] = p, 1
    return x, mask


def layout(random: np.random.Generator, words: list[str]) -> tuple[str, set[str]]:
    """A page in a random layout, and the texts of its main blocks."""
    one = lambda *of: of[random.integers(len(of))]
    maybe = lambda share: random.random() < share
    main: set[str] = set()

    def say(least: int, most: int) -> str:
        return " ".join(words[i] for i in random.integers(0, len(words), random.integers(least, most + 1)))

    def box(tag: str, names: tuple, inner: str) -> str:
        name = one(*names) if names else ""
        return f"<{tag}{f' {one("class", "class", "id")}=\"{name}\"' if name else ''}>{inner}</{tag}>"

    def links(tag: str) -> str:
        return f"<{tag}>" + "".join(f'<li><a href="#">{say(1, 3)}</a></li>' for _ in range(random.integers(2, 9))) + f"</{tag}>"

    def own(tag: str, text: str) -> str:
        main.add(text)
        inner = text if maybe(0.6) else f"<{one('b', 'em', 'span', 'strong')}>{text}"
        return f"<{tag}>{inner}" + (f"</{tag}>" if maybe(0.9) else "<br>")

    def plain() -> str:
        text = say(2, 60)
        main.add(text)
        return f"<div>{text}</div>"

    table = lambda: "<table>" + "".join(f"<tr>{own(one('td', 'td', 'th'), say(2, 6))}{own('td', say(2, 6))}</tr>" for _ in range(random.integers(1, 5))) + "</table>"
    code = lambda: f"<div>{own('pre', say(3, 40))}</div>"
    caption = lambda: f'<figure><img src="#">{own("figcaption", say(2, 15))}</figure>'

    def article() -> str:
        parts = [own(one("h1", "h1", "h2"), say(1, 14))] if maybe(0.85) else []
        for _ in range(random.integers(1, 14)):
            kind = random.random()
            parts.append(own("p", say(1, 90)) if kind < 0.85 else own("h2", say(1, 8)) if kind < 0.9 else own("blockquote", say(4, 40)) if kind < 0.94 else f"<ul>{own('li', say(2, 15))}{own('li', say(2, 15))}</ul>")
            if maybe(0.12):
                parts.append(one(table, code, caption, plain)())
            if maybe(0.04):
                parts.append(box(one("div", "aside"), ("ad", "ads", "advert", "promo", "related"), say(2, 25)))
        return "".join(parts)

    notice = lambda: box("div", ("cookie-notice", "notice", "banner", "alert", "consent", "newsletter"), f"<p>{say(4, 30)}</p>" if maybe(0.5) else say(4, 30))
    advert = lambda: box("div", ("ad", "ads", "advert", "sponsored", "promo", "ad-slot"), f"<p>{say(2, 30)}</p>" if maybe(0.3) else say(2, 30))
    side = lambda: box(one("aside", "div"), ("sidebar", "side", "related", "widget"), f"<h3>{say(1, 4)}</h3>" + (links("ul") if maybe(0.6) else f"<p>{say(3, 40)}</p>"))
    comments = lambda: box(one("section", "div"), ("comments", "comment-list", "replies", "discussion"), f"<h2>{say(1, 3)}</h2>" + "".join(box(one("div", "li", "article"), ("comment", "reply"), f"<p>{say(2, 50)}</p>") for _ in range(random.integers(1, 6))))
    form = lambda: f"<form><label>{say(1, 4)}</label><p>{say(2, 12)}</p></form>"
    menu = lambda: one(lambda: f"<nav>{links('ul')}</nav>", lambda: box("div", ("menu", "nav", "navigation", "topbar"), links("ul")))()
    holder = one(("article", ()), ("article", ()), ("main", ()), ("article", ("post", "entry", "story")), ("div", ("content", "post", "entry-content", "article-body", "main")), ("section", ("content", "article", "story")))
    parts = [box("header", (), f"<h1>{say(1, 4)}</h1>" if maybe(0.5) else say(1, 6))] if maybe(0.3) else []
    parts += [menu()] if maybe(0.9) else []
    parts += [x() for x, share in ((notice, 0.25), (advert, 0.5), (side, 0.2), (form, 0.1)) if maybe(share)]
    parts += [box(*holder, article())]
    parts += [x() for x, share in ((side, 0.25), (advert, 0.2), (comments, 0.35), (form, 0.2), (notice, 0.1)) if maybe(share)]
    parts += [box("footer", (), f"&copy; {say(1, 20)}") if maybe(0.8) else box("div", ("footer", "copyright", "legal"), f"<p>{say(2, 20)}</p>")] if maybe(0.95) else []
    return f"<html><head><title>{say(1, 10)}</title></head><body>{''.join(parts)}</body></html>", main


def fit(words: list[str], layouts: int = LAYOUTS, epochs: int = 4, seed: int = 11) -> Network:
    random = np.random.default_rng(seed)
    pages, labels = [], []
    for _ in range(layouts):
        page, main = layout(random, words)
        own = blocks(page)
        pages.append(vectors(own))
        labels.append(np.array([text in main and "title" not in path for path, text, _ in own], dtype=np.float32))
    new = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0] / 2)).astype(np.float32)
    gate = np.repeat([0, 1, 0, 0], HIDDEN).astype(np.float32)  # memory is kept at first
    net = Network([new(INPUTS, 4 * HIDDEN), new(HIDDEN, 4 * HIDDEN), gate.copy(), new(INPUTS, 4 * HIDDEN), new(HIDDEN, 4 * HIDDEN), gate.copy(), new(2 * HIDDEN), np.zeros(1, np.float32)])
    first, second, step = [np.zeros_like(p) for p in net.parts], [np.zeros_like(p) for p in net.parts], 0
    for epoch in range(epochs):
        for part in np.array_split(np.random.default_rng(seed + epoch).permutation(layouts), max(1, layouts // 24)):
            x, mask = _padded([pages[i] for i in part])
            label = np.zeros_like(mask)
            for k, i in enumerate(part):
                label[: len(labels[i]), k] = labels[i]
            step += 1
            for p, g, m, v in zip(net.parts, net.gradients(x, mask, label), first, second, strict=True):
                g = np.clip(g, -1, 1)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def train(pages: DataFrame, most: int = WORD_PAGES) -> Network:
    """Train on generated layouts filled with words from at most ``most`` of the pages."""
    some = pages.where("html IS NOT NULL").select(F.xxhash64("page_id").alias("h"), "page_id").orderBy("h", "page_id").limit(most)
    rows = pages.join(F.broadcast(some.select("page_id").distinct()), "page_id").select("page_id", "html").orderBy("page_id", "html").limit(most)
    some_of = lambda own: own[:: -(-len(own) // BLOCK_WORDS)]  # spread over the whole block
    words = [w for r in rows.toLocalIterator() for _, text, _ in blocks(r["html"]) for w in some_of(text.split())]
    return fit(words or ["word"])


def main_text(pages: DataFrame, network: Network) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages``: its main blocks joined by line feeds.

    Inside a block white space is one space and character references are decoded.
    A page without html or without main text has an empty text.  Other columns are
    not read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        for batch in by_size(batches, "html"):
            own = [blocks(page or "") for page in batch.column("html").to_pylist()]
            labels = shared.value.label([vectors(p) for p in own])
            text = ["\n".join(t for (_, t, _), keep in zip(p, found, strict=True) if keep) for p, found in zip(own, labels, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(text, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return main_text(pages, train(pages)).withColumn("n_chars", F.length("text").cast("long"))
