"""Main text of web pages by a recurrent labeller of their blocks.

A bidirectional LSTM reads a page's blocks in order. Each block is given by the
hashed names of the elements around it, its hashed words, and a few shares such as
that of linked text. Every block is so judged with the whole page in view.

No labelled pages are needed: the network is trained on pages that
``training_page`` lays out, with content and the usual surroundings in varied
markup. Training is seeded, so that every run has the same network.

A null or empty page, or one without content, has an empty text. Pages with
equal ids are read one by one; only the html column is read.
"""

from __future__ import annotations

import functools
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from stocklens.llm.common import text_or_empty
from stocklens.llm.html_blocks import Block, blocks

NAMES, WORDS, SHARES = 512, 64, 5
INPUTS = NAMES + WORDS + SHARES
HIDDEN = 12
TOGETHER = 256  # pages that are labelled in one pass

SURROUNDINGS = {
    "menu": ["nav", "div.menu", "ul.nav", "div.navbar", "div.breadcrumbs", "div#navigation",
             "div.pagination", "div.topbar", "ul.links"],
    "header": ["header", "div.header", "div#masthead", "div.site-header", "div.logo", "div.branding"],
    "footer": ["footer", "div.footer", "div#footer", "div.site-footer", "div.copyright",
               "div.bottom", "div.legal"],
    "sidebar": ["aside", "div.sidebar", "div#sidebar", "div.widget", "div.related", "div.popular",
                "section.recommended", "div.trending", "div.side"],
    "advert": ["div.ad", "div.ads", "div.advert", "div.advertisement", "div.banner", "div.sponsored",
               "div.promo", "aside.ad", "section.promotion", "div#ad-top", "p.ad", "div.sponsor"],
    "notice": ["div.cookie-notice", "div.notice", "div.consent", "div.alert", "div.popup",
               "div#gdpr", "div.modal", "p.notice", "section.cookies", "div.message", "div.paywall"],
    "form": ["form", "form.search", "div.newsletter", "form.login", "div.subscribe", "div.signup",
             "form.comment-form", "fieldset"],
    "comments": ["div.comments", "section#comments", "div#disqus", "div.comment", "ol.comment-list",
                 "div.replies", "section.responses", "div.discussion", "ul.comments"],
    "sharing": ["div.share", "div.social", "ul.tags", "div.author-box", "div.byline", "div.meta"],
}
CONTENT = ["article", "main", "div.content", "div#content", "div.post-content", "div.entry-content",
           "div.article-body", "section.story", "article.post", "div.text", "div", "div#main",
           "main.article", "section", "div.post", "div.body"]
FRAMES = ["", "", "", "div", "div.container", "div#page", "div.wrapper", "div.row"]
MARK = "\ue000"  # private use, so that no page has it
PHRASES = """home about contact privacy terms cookies accept subscribe newsletter login search share
comment reply copyright rights reserved advertisement sponsored related more read next previous menu
sign email password submit follow""".split()


def _wrap(kind: str, inner: str) -> str:
    tag, mark, name = (kind.partition("#") if "#" in kind else kind.partition("."))
    attribute = f' {"id" if mark == "#" else "class"}="{name}"' if mark else ""
    return f"<{tag}{attribute}>{inner}</{tag}>" if tag else inner


def training_page(draw: random.Random) -> str:
    """A page whose content blocks begin with the mark U+E000."""
    def words(least: int, most: int) -> str:
        text = " ".join("".join(draw.choices("aeiourstlnmdcpéüñ", k=draw.randint(2, 9)))
                        for _ in range(draw.randint(least, most)))
        return text.capitalize() + draw.choice([".", ".", "", "!"])

    def surrounding(kind: str) -> str:
        style, size = draw.random(), draw.randint(1, 6)
        phrase = lambda: draw.choice([words(1, 3), " ".join(draw.choices(PHRASES, k=2))])
        if kind in ("menu", "sidebar", "sharing") and style < 0.8 or style < 0.15:
            inner = "".join(f"<li><a href='#'>{phrase()}</a></li>" for _ in range(size))
            inner = f"<ul>{inner}</ul>" if draw.random() < 0.7 else inner.replace("li>", "span>")
        elif style < 0.6:
            inner = words(2, 40) if draw.random() < 0.7 else phrase() + " " + words(1, 12)
        else:
            tag = draw.choice(["p", "div", "p", "article" if kind == "comments" else "p"])
            inner = "".join(f"<{tag}>{words(1, 50)}</{tag}>" for _ in range(size))
            if draw.random() < 0.4:
                inner = f"<{draw.choice(['h2', 'h3', 'h4'])}>{phrase()}</h3>" + inner
        return _wrap(draw.choice(SURROUNDINGS[kind]), inner)

    def paragraph() -> str:
        text = MARK + words(1, draw.choice([3, 20, 80, 200]))
        if draw.random() < 0.2:
            text = text.replace(" ", " <a href='#'>x</a> ", 1)
        tag = draw.choices(["p", "p><b", "li", "h2", "blockquote", "div", "pre", "td"],
                           [60, 12, 6, 6, 3, 5, 1, 2])[0]
        return f"<{tag}>{text}" + ("" if tag == "p><b" else f"</{tag}>")

    title = f"<h1>{MARK}{words(1, 12)}</h1>"
    if draw.random() < 0.2:
        title = f"<header>{title}</header>"
    body = [paragraph() for _ in range(draw.choice([0, 1, 2, 5, 12, 25]))]
    if draw.random() < 0.85:
        body.insert(0, title)
    inside = [surrounding(k) for k in ("advert", "notice", "form", "comments", "sharing", "sidebar")
              if draw.random() < 0.12]
    for part in inside:
        body.insert(draw.randint(0, len(body)), part)
    before = [surrounding(k) for k in ("notice", "menu", "header", "advert", "form", "sidebar")
              if draw.random() < 0.4]
    after = [surrounding(k) for k in ("comments", "advert", "sidebar", "menu", "form", "notice",
                                      "sharing", "footer") if draw.random() < 0.4]
    draw.shuffle(before)
    content = _wrap(draw.choice(CONTENT), "".join(body))
    return "<body>" + _wrap(draw.choice(FRAMES), "".join(before) + content + "".join(after))


def features(page: list[Block]) -> np.ndarray:
    """One row of inputs per block."""
    x = np.zeros((len(page), INPUTS), "f4")
    for i, block in enumerate(page):
        depth = len(block.path)
        for k, name in enumerate(block.path):
            x[i, _bucket(name)] = 1.0 if k < depth - 1 else 1.5
        text = block.text
        places = [zlib.crc32(word) % WORDS for word in text.lower().encode().split(b" ")]
        x[i, NAMES:NAMES + WORDS] = np.bincount(places, minlength=WORDS) / len(places)
        x[i, -5:] = (block.linked / len(text), min(1.0, len(text) / 400), text[-1] in ".!?:",
                     i / len(page), min(1.0, len(page) / 50))
    return x


@functools.lru_cache(4096)
def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % NAMES


def _gates(z: np.ndarray) -> tuple[np.ndarray, ...]:
    h = HIDDEN
    s = 1 / (1 + np.exp(-z[:, :3 * h]))
    return s[:, :h], s[:, h:2 * h], s[:, 2 * h:], np.tanh(z[:, 3 * h:])


class Labeller:
    """Bidirectional LSTM with one output per block."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @classmethod
    def fresh(cls, seed: int = 1) -> Labeller:
        draw = np.random.default_rng(seed)
        w = {}
        for side in "lr":
            w[f"x{side}"] = draw.normal(0, 0.1, (INPUTS, 4 * HIDDEN)).astype("f4")
            w[f"h{side}"] = draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype("f4")
            w[f"b{side}"] = np.zeros(4 * HIDDEN, "f4")
            w[f"b{side}"][HIDDEN:2 * HIDDEN] = 1
        w["o"] = draw.normal(0, 0.2, 2 * HIDDEN).astype("f4")
        w["d"] = np.zeros(INPUTS, "f4")
        w["c"] = np.zeros(1, "f4")
        return cls(w)

    def _read(self, x: np.ndarray, mask: np.ndarray, side: str):
        """States of one direction; x is (steps, pages, inputs)."""
        w = self.w
        z = (x.reshape(-1, INPUTS) @ w[f"x{side}"] + w[f"b{side}"]).reshape(*x.shape[:2], -1)
        h = c = np.zeros((x.shape[1], HIDDEN), "f4")
        states, trace = np.zeros((*x.shape[:2], HIDDEN), "f4"), []
        for t in range(len(x)) if side == "l" else range(len(x) - 1, -1, -1):
            m = mask[t][:, None]
            i, f, o, g = _gates(z[t] + h @ w[f"h{side}"])
            new = f * c + i * g
            trace.append((t, h, c, i, f, o, g, new))
            c = np.where(m, new, c)
            h = np.where(m, o * np.tanh(new), h)
            states[t] = h
        return states, trace

    def odds(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        left, right = self._read(x, mask, "l")[0], self._read(x, mask, "r")[0]
        return np.concatenate([left, right], 2) @ self.w["o"] + x @ self.w["d"] + self.w["c"]

    def slopes(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over all blocks."""
        w, out = self.w, {}
        read = {s: self._read(x, mask, s) for s in "lr"}
        both = np.concatenate([read["l"][0], read["r"][0]], 2)
        p = 1 / (1 + np.exp(-(both @ w["o"] + x @ w["d"] + w["c"])))
        error = (np.where(mask, p - y, 0) / mask.sum()).astype("f4")
        out["o"] = error.ravel() @ both.reshape(-1, 2 * HIDDEN)
        out["d"], out["c"] = error.ravel() @ x.reshape(-1, INPUTS), error.sum()[None]
        for k, side in enumerate("lr"):
            up = error[..., None] * w["o"][k * HIDDEN:(k + 1) * HIDDEN]
            dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), "f4")
            dh = dc = np.zeros((x.shape[1], HIDDEN), "f4")
            out[f"h{side}"] = np.zeros_like(w[f"h{side}"])
            for t, h, c, i, f, o, g, new in reversed(read[side][1]):
                m, dh = mask[t][:, None], dh + up[t]
                tanh = np.tanh(new)
                d_new = np.where(m, dc + dh * o * (1 - tanh * tanh), 0)
                dz = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f),
                                     np.where(m, dh * tanh, 0) * o * (1 - o),
                                     d_new * i * (1 - g * g)], 1)
                dz_all[t] = dz
                out[f"h{side}"] += h.T @ dz
                dh = dz @ w[f"h{side}"].T + np.where(m, 0, dh)
                dc = d_new * f + np.where(m, 0, dc)
            out[f"x{side}"] = x.reshape(-1, INPUTS).T @ dz_all.reshape(-1, 4 * HIDDEN)
            out[f"b{side}"] = dz_all.sum((0, 1))
        return out

    def content(self, pages: list[list[Block]]) -> list[list[bool]]:
        """Whether each block of each page belongs to the main text."""
        found: list[list[bool]] = [[] for _ in pages]
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        at = 0
        while at < len(order):
            # Pages of like length go together; long ones in smaller numbers.
            most = max(1, min(TOGETHER, 20_000 // max(1, len(pages[order[at]]))))
            group = order[at:at + most]
            while len(group) > 1 and len(pages[group[-1]]) > 2 * len(pages[group[0]]) + 8:
                group.pop()
            at += len(group)
            x, mask = padded([features(pages[i]) for i in group])
            if len(x):
                odds = self.odds(x, mask)
                for k, i in enumerate(group):
                    found[i] = (odds[:len(pages[i]), k] > 0).tolist()
        return found


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, rows), default=0)
    x, mask = np.zeros((steps, len(rows), INPUTS), "f4"), np.zeros((steps, len(rows)), bool)
    for i, row in enumerate(rows):
        x[:len(row), i], mask[:len(row), i] = row, True
    return x, mask


@functools.lru_cache(1)
def trained(pages: int = 4000, batch: int = 40, epochs: int = 6, seed: int = 5) -> Labeller:
    """The labeller, trained on generated pages; once per process."""
    draw, model = random.Random(seed), Labeller.fresh()
    rows = []
    for _ in range(pages):
        marked = blocks(training_page(draw))
        label = np.array([b.text.startswith(MARK) for b in marked], "f4")
        plain = [b._replace(text=b.text.lstrip(MARK) or "x") for b in marked]
        if plain:
            rows.append((features(plain), label))
    first, second = ({k: np.zeros_like(v) for k, v in model.w.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        draw.shuffle(rows)
        near = 10 * batch  # pages of like length share a batch, which saves padding
        ordered = [r for at in range(0, len(rows), near)
                   for r in sorted(rows[at:at + near], key=lambda r: len(r[1]))]
        starts = list(range(0, len(rows), batch))
        draw.shuffle(starts)
        for at in starts:
            part = ordered[at:at + batch]
            x, mask = padded([r[0] for r in part])
            y = np.zeros(mask.shape, "f4")
            for i, (_, label) in enumerate(part):
                y[:len(label), i] = label
            step += 1
            rate = 0.02 * (1 - 0.9 * step * batch / (epochs * len(rows) + batch))
            for k, slope in model.slopes(x, mask, y).items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope * slope - second[k])
                model.w[k] -= (rate * first[k] / (1 - 0.9 ** step)
                               / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)).astype("f4")
    return model


def main_text(model: Labeller, pages: list[str]) -> list[str]:
    split = [blocks(p) for p in pages]
    return ["\n".join(b.text for b, keep in zip(page, kept) if keep)
            for page, kept in zip(split, model.content(split))]


def extractor():
    """A function of an html column: the page's main text, blocks joined by newlines."""
    weights = trained().w

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = Labeller(weights)
        for pages in batches:
            texts = []
            for at in range(0, len(pages), TOGETHER):
                texts += main_text(model, pages.iloc[at:at + TOGETHER].tolist())
            yield pd.Series(texts, dtype=object)

    return lambda html: extract(text_or_empty(html))
