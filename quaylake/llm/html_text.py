"""Extract the main text of web pages with a recurrent block labeller.

A page becomes the sequence of its text blocks. A small bidirectional LSTM reads for each the
tags above it and its hashed words, and decides with the whole page in view which blocks are
the article. It is trained on practice pages: texts of real pages laid out anew, so that the
label of every block is known.
"""

from __future__ import annotations

import html
import random
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.sources.tables import read_table

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|textarea)\b(?:\"[^\"]*\"|'[^']*'|[^<>\"'])*>.*?(?:</\1\s*>|\Z)"
                    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*)>", re.S | re.I)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that hold one text each; the blocks of one container share the elements above these.
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre", "table", "tbody", "tr", "td", "th", "figure", "figcaption"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
PATHS, WORDS = 96, 32
FEATURES = PATHS + WORDS + 3


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int = 0

    @property
    def container(self) -> tuple[str, ...]:
        """The elements that the block shares with its neighbours."""
        end = len(self.path)
        while end and self.path[end - 1].split()[0] in LEAVES:
            end -= 1
        return self.path[:end]


def blocks(page: str) -> list[Block]:
    """The texts between block tags in page order, with the tags, classes and ids above them; references decoded, white space single."""
    found: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            found.append(Block(tuple(mark for tag, mark in stack if tag not in INLINE), text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if text and any(tag == "a" for tag, _ in stack[-4:]):
            linked += len(text)

    for m in MARKUP.finditer(page):
        take(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if m[1]:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag and tag not in INLINE:
            close()
        if not tag or tag in VOID:
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        else:
            if tag in ("p", "li", "h1", "h2", "h3") and any(t == tag for t, _ in stack[-3:]):
                del stack[max(i for i, (t, _) in enumerate(stack) if t == tag):]
            stack.append((tag, " ".join([tag, *("".join(x) for x in NAMED.findall(m[4] or ""))]).lower()))
    take(page[at:])
    close()
    return found


@lru_cache(1 << 14)
def path_columns(path: tuple[str, ...]) -> np.ndarray:
    return np.unique([crc32(token.encode()) % PATHS for mark in path for token in re.split(r"[\s_-]+", mark) if token]).astype(np.int64)


def features(page: Sequence[Block]) -> np.ndarray:
    out = np.zeros((len(page), FEATURES), np.float32)
    for row, block in zip(out, page, strict=True):
        row[path_columns(block.path)] = 1
        words = np.bincount([crc32(w) % WORDS for w in block.text.lower().encode().split()], minlength=WORDS)
        row[PATHS : PATHS + WORDS] = words / max(1, words.sum())
        row[-3:] = np.log1p(len(block.text)) / 6, block.linked / len(block.text), 1
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class Labeller:
    """A bidirectional LSTM over the blocks of a page and a logistic output for each block."""

    hidden: int = 20
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def start(self, rng: np.random.Generator) -> None:
        for side in "ab":
            self.weights[side] = (rng.standard_normal((FEATURES + self.hidden, 4 * self.hidden)) / 8).astype(np.float32)
        self.weights["out"] = (rng.standard_normal(2 * self.hidden) / 8).astype(np.float32)

    def run(self, side: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        n, w = self.hidden, self.weights[side]
        inputs = x @ w[:FEATURES]
        h = c = np.zeros((x.shape[1], n), x.dtype)
        states, steps = np.zeros((*x.shape[:2], n), x.dtype), []
        for t in range(len(x)) if side == "a" else range(len(x) - 1, -1, -1):
            gates = inputs[t] + h @ w[FEATURES:]
            i, f, o, g = sigmoid(gates[:, :n]), sigmoid(gates[:, n : 2 * n] + 1), sigmoid(gates[:, 2 * n : 3 * n]), np.tanh(gates[:, 3 * n :])
            fresh = f * c + i * g
            steps.append((t, h, c, i, f, o, g, np.tanh(fresh)))
            m = mask[t][:, None]
            c = m * fresh + (1 - m) * c
            h = m * o * np.tanh(fresh) + (1 - m) * h
            states[t] = h
        return states, steps

    def score(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return sigmoid(np.concatenate([self.run(s, x, mask)[0] for s in "ab"], axis=2) @ self.weights["out"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        n, runs = self.hidden, {s: self.run(s, x, mask) for s in "ab"}
        states = np.concatenate([runs[s][0] for s in "ab"], axis=2)
        wrong = (sigmoid(states @ self.weights["out"]) - labels) * mask / mask.sum()
        out = {"out": np.einsum("tb,tbh->h", wrong, states)}
        for k, side in enumerate("ab"):
            w, total = self.weights[side], np.zeros_like(self.weights[side])
            back = wrong[:, :, None] * self.weights["out"][k * n : (k + 1) * n]
            dh = dc = np.zeros((x.shape[1], n), np.float32)
            for t, h, c, i, f, o, g, tanh in reversed(runs[side][1]):
                m = mask[t][:, None]
                dh = dh + back[t]
                new_h = m * dh
                new_c = m * dc + new_h * o * (1 - tanh**2)
                gates = np.concatenate([new_c * g * i * (1 - i), new_c * c * f * (1 - f), new_h * tanh * o * (1 - o), new_c * i * (1 - g**2)], axis=1)
                total += np.concatenate([x[t], h], axis=1).T @ gates
                dh = (1 - m) * dh + gates @ w[FEATURES:].T
                dc = (1 - m) * dc + new_c * f
            out[side] = total
        return out

    def fit(self, pages: Sequence[tuple[np.ndarray, np.ndarray]], *, epochs: int = 8, batch: int = 16, rate: float = 0.01, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.start(rng)
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(pages), batch):
                some = [pages[i] for i in order[at : at + batch]]
                x, mask = padded([p for p, _ in some])
                labels = np.zeros(mask.shape, np.float32)
                for b, (_, known) in enumerate(some):
                    labels[: len(known), b] = known
                step += 1
                for k, slope in self.gradients(x, mask, labels).items():
                    one, two = moments[k]
                    one += 0.1 * (slope - one)
                    two += 0.01 * (slope**2 - two)
                    self.weights[k] -= rate * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-7)


def padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), FEATURES), np.float32), np.zeros((longest, len(pages)), np.float32)
    for b, page in enumerate(pages):
        x[: len(page), b], mask[: len(page), b] = page, 1
    return x, mask


#: How practice pages mark up what is not the article: an element, and the classes or ids it may carry.
ASIDES = {"nav": "nav menu navbar navigation breadcrumb main-menu", "header": "header masthead site-header top banner", "footer": "footer site-footer bottom copyright",
          "aside": "sidebar related widget more-stories recommended", "form": "search newsletter login subscribe contact",
          "section": "comments comment-list discussion replies respond"}
NOTICES = "ad ads advert sponsored promo cookie cookie-notice notice consent popup share social comments comment sidebar menu footer related newsletter banner"
ARTICLES = ("<article{}>", "<main{}>", "<div{}>", "<section{}>")
BODIES = "article content post post-content entry entry-content story article-body main text body"


def practice_page(rnd: random.Random, words: Sequence[str]) -> tuple[str, str]:
    """A page laid out at random from ``words``, and the text of its article."""
    def prose(low: int, high: int) -> str:
        return " ".join(rnd.choices(words, k=rnd.randint(low, high)))

    def named(names: str) -> str:
        return f' {rnd.choice(["class", "id"])}="{rnd.choice(names.split())}"'

    def outside() -> str:
        if rnd.random() < 0.5:
            tag, names = "div", NOTICES
        else:
            tag = rnd.choice(list(ASIDES))
            names = ASIDES[tag]
        label = named(names) if tag in ("div", "section") or rnd.random() < 0.4 else ""
        inner = rnd.choice([
            lambda: prose(2, 25), lambda: f"<p>{prose(3, 40)}</p>" * rnd.randint(1, 3), lambda: f"<h3>{prose(1, 4)}</h3><p>{prose(3, 30)}</p>",
            lambda: "<ul>" + "".join(f'<li><a href="/x">{prose(1, 4)}</a></li>' for _ in range(rnd.randint(2, 8))) + "</ul>"])()
        return f"<{tag}{label}>{inner}</{tag}>"

    story, said = [], []
    for i in range(rnd.choice([1, 2, 4, 8, 15])):
        text = prose(1, 12) if i == 0 or rnd.random() < 0.25 else prose(5, 120)
        tag = "h1" if i == 0 and rnd.random() < 0.8 else rnd.choice(["p", "p", "p", "p", "h2", "blockquote", "li", "pre", "td"])
        story.append(rnd.choice([f"<{tag}>{text}</{tag}>", f"<{tag}>{text}", f"<{tag}><b>{text}<br>"]) if tag == "p" else f"<{tag}>{text}</{tag}>")
        said.append(text)
        if rnd.random() < 0.04:
            story.append(f"<div{named('ad advert sponsored share related')}>{prose(2, 15)}</div>")
    frame = rnd.choice(ARTICLES)
    label = named(BODIES) if frame.startswith(("<div", "<section")) or rnd.random() < 0.3 else ""
    body = frame.format(label) + "".join(story) + f"</{frame[1:-3]}>"
    around = [outside() for _ in range(rnd.randint(0, 4))] + [body] + [outside() for _ in range(rnd.randint(0, 4))]
    page = "".join(around)
    return f"<html><body>{f'<div class=wrapper>{page}</div>' if rnd.random() < 0.3 else page}</body></html>", " ".join(said)


def trained_labeller(words: Sequence[str], *, pages: int = 700, seed: int = 5) -> Labeller:
    """Train on practice pages, whose articles are known."""
    rnd, known = random.Random(seed), []
    for _ in range(pages):
        page, article = practice_page(rnd, words)
        left, found, labels = article, blocks(page), []
        for block in found:
            inside = any(mark.split()[0] in ("article", "main") or set(mark.split()[1:]) & set(BODIES.split()) for mark in block.path)
            labels.append(inside and left.startswith(block.text))
            if labels[-1]:
                left = left[len(block.text) :].lstrip()
        known.append((features(found), np.array(labels, np.float32)))
    model = Labeller()
    model.fit(known)
    return model


def article_of(page: Sequence[Block], scores: np.ndarray) -> str:
    """The text of the containers whose blocks are on the whole likelier in than out, so that a short paragraph stays with its neighbours."""
    votes: dict[tuple[str, ...], float] = defaultdict(float)
    sure = np.clip(scores, 1e-4, 1 - 1e-4)
    for block, vote in zip(page, np.log(sure / (1 - sure)).tolist(), strict=True):
        votes[block.container] += vote
    return " ".join(block.text for block in page if votes[block.container] >= 0)


def main_texts(model: Labeller, pages: Sequence[str | None], most: int = 20_000) -> Iterator[str]:
    """The article of each page. ``most`` bounds the padded blocks scored at once."""
    parsed = [blocks(p or "") for p in pages]
    order = sorted(range(len(parsed)), key=lambda i: len(parsed[i]))
    out = [""] * len(parsed)
    while order:
        longest = len(parsed[order[-1]])
        some = [order.pop() for _ in range(max(1, min(len(order), most // max(1, longest))))]
        if longest:
            scores = model.score(*padded([features(parsed[i]) for i in some]))
            for b, i in enumerate(some):
                out[i] = article_of(parsed[i], scores[: len(parsed[i]), b])
    return iter(out)


def common_words(pages: DataFrame, html_col: str, sample: int, most: int) -> list[str]:
    """The ``most`` frequent words of the texts of ``sample`` pages chosen by hash, each as often as one in a thousand; only they reach the driver."""
    named = pages.select(F.xxhash64(html_col).alias("hash"), F.col(html_col).alias("page")).where("page is not null")
    chosen = [r[0] for r in named.select("hash").distinct().orderBy("hash").limit(sample).collect()]

    @F.pandas_udf("array<string>")
    def spoken(column: pd.Series) -> pd.Series:
        return column.map(lambda page: [w for block in blocks(page) for w in block.text.split()])

    words = named.where(F.col("hash").isin(chosen)).select(F.explode(spoken("page")).alias("word")).groupBy("word").count()
    top = words.orderBy(F.desc("count"), "word").limit(most).collect()
    total = sum(r["count"] for r in top)
    return [r.word for r in top for _ in range(-(-1000 * r["count"] // total))] or ["word"]


def extract_text(pages: DataFrame, *, html_col: str = "html", sample: int = 200, vocabulary: int = 5000) -> DataFrame:
    """Add ``text``, the page's article, and ``n_chars`` to every row; columns of these names are replaced.

    The labeller learns from practice pages that use the ``vocabulary`` most frequent words of
    ``sample`` pages, chosen by hash; their texts stay on the executors. A missing or empty page has an empty text.
    """
    spark = pages.sparkSession
    model = spark.sparkContext.broadcast(trained_labeller(common_words(pages, html_col, sample, vocabulary)))

    @F.pandas_udf("string")
    def article(column: pd.Series) -> pd.Series:
        step = 200
        return pd.Series([t for at in range(0, len(column), step) for t in main_texts(model.value, column.iloc[at : at + step].tolist())], dtype="object")

    return pages.withColumn("text", article(F.col(html_col))).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its address, its main text and the text's length."""
    return extract_text(read_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")
