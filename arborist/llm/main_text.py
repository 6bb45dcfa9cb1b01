"""Extract the main text of web pages with a linear-chain conditional random field.

A page is cut into leaf blocks: stretches of text without a block element inside.
Each block is described by its ancestors' tags, the words in their class and id
attributes, and by its text (length, share of links, punctuation). The chain model
labels the blocks of a page together as main text or not, since neighbours tend to
agree, and Viterbi decoding picks the best sequence.

The model is trained on labelled pages that a rule composes from common page parts:
main containers and menus, headers, footers, side bars, notices, adverts, forms and
reader comments around and inside them. Their number is ``TRAINING_PAGES``.

Results for unusual rows: a NULL or empty page, or one without main text, gives an
empty text; unclosed and unknown elements are accepted; repeated rows are extracted
each.
"""

from __future__ import annotations

import functools
import html
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TRAINING_PAGES = 600
FEATURES = 4096

# Elements that begin a new block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not text of the page.
HIDDEN_TAGS = frozenset("iframe noscript script style svg template textarea title".split())
# Hidden elements whose content is markup: without an end tag, only the tag itself is hidden.
MARKUP_TAGS = frozenset("noscript svg".split())
# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end an open one of the same group.
SIBLINGS = {"p": "p", "li": "li", "dd": "dd dt", "dt": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

# What a tag holds after its name. A quote mark opens a value only right after an equals sign.
_ATTRIBUTES = r"""(?:[^>=]|=(?!\s*["'])|=\s*"[^"]*"|=\s*'[^']*')*"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Tags of MARKUP_TAGS, outside comments and scripts.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|$)|<(script|style)\b.*?(?:</\1\s*>|$)|<(/?)(noscript|svg)(?=[\s/>])({_ATTRIBUTES})>", re.S | re.I
)
_UNQUOTED_END = re.compile(r"""=\s*[^\s"'=]+$""")


def _closes_itself(attributes: str) -> bool:
    """Whether a tag ends in a slash that is not part of an unquoted value."""
    return attributes.endswith("/") and not _UNQUOTED_END.search(attributes)


def _markup_ends(page: str) -> dict[int, int]:
    """Where each element of ``MARKUP_TAGS`` that has an end tag ends, by where its content begins."""
    opened: dict[str, list[int]] = {tag: [] for tag in MARKUP_TAGS}
    ends = {}
    for token in _MARKUP.finditer(page):
        tag = (token[3] or "").lower()
        if tag and not token[2]:
            if tag != "svg" or not _closes_itself(token[4]):
                opened[tag].append(token.end())
        elif tag and opened[tag]:
            ends[opened[tag].pop()] = token.end()
    return ends


def leaf_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """The ancestors, the text and the number of characters inside links of each block in page order.

    An ancestor is its tag followed by the words of its class, id and role.
    """
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = at = 0
    ends: dict[int, int] | None = None

    def block():
        text = " ".join(html.unescape("".join(parts)).split())
        return (tuple(full for _, full in stack), text, linked) if text else None

    while at < len(page):
        token = _TOKEN.search(page, at)
        piece = page[at : token.start() if token else len(page)]
        if piece:
            parts.append(piece)
            linked += len(piece) if any(tag == "a" for tag, _ in stack) else 0
        if not token:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if tag in MARKUP_TAGS and not token[1]:
            ends = _markup_ends(page) if ends is None else ends
            at = ends.get(at, at)
        elif tag in HIDDEN_TAGS and not token[1]:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            parts.append(" ")
        elif tag:
            if tag in BLOCK_TAGS:
                if found := block():
                    yield found
                parts, linked = [], 0
            if token[1]:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if depth is not None:
                    del stack[depth:]
            elif tag not in VOID_TAGS:
                ended = SIBLINGS.get(tag, "").split()
                scope = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in BLOCK_TAGS), None)
                if scope is not None and stack[scope][0] in ended:
                    del stack[scope:]
                names = " ".join("".join(m.groups("")) for m in _NAMES.finditer(token[3]))
                stack.append((tag, f"{tag} {names.lower()}".strip()))
    if found := block():
        yield found


def _index(name: str) -> int:
    return zlib.crc32(name.encode()) % FEATURES


@functools.lru_cache(maxsize=50_000)
def ancestor_features(ancestors: tuple[str, ...]) -> tuple[int, ...]:
    """Features of the tags and attribute words above a block."""
    found = {"bias"}
    for element in ancestors:
        tag, _, names = element.partition(" ")
        found.add(f"tag {tag}")
        found.update(f"name {word}" for word in re.findall(r"[^\W\d_]+", names))
    blocks = [e.partition(" ")[0] for e in ancestors if e.partition(" ")[0] in BLOCK_TAGS]
    found.add(f"own {blocks[-1] if blocks else ''}")
    return tuple(sorted({_index(name) for name in found}))


def text_features(text: str, linked: int) -> tuple[int, ...]:
    """Features of a block's length, links and punctuation."""
    words = text.count(" ") + 1
    return (
        _index(f"words {min(words.bit_length(), 7)}"),
        _index(f"linked {min(4, 4 * linked // len(text))}"),
        _index(f"ends {text[-1] in '.!?:;…”»'}"),
    )


# Markup of page parts: tag and class. Each part holds text that is not the article...
OTHER_PARTS = (
    "nav", "header", "footer", "aside", "form", "div menu", "div nav navigation", "ul menu", "div navbar", "div header",
    "div masthead", "div footer", "div copyright", "div sidebar", "div side widget", "div ad", "div ads advert",
    "div advertisement", "div banner", "div sponsored promo", "div cookie notice", "div consent", "div notice alert",
    "div popup modal", "div newsletter subscribe", "div login search", "div comments", "section comments",
    "div comment reply", "ol comment list", "div share social", "div related", "div breadcrumb", "div pagination pager",
    "div tags", "div disqus respond",
)
# ...or the article itself; the last one is a page without a container.
MAIN_PARTS = (
    "article", "main", "div content", "div article body", "div post", "div entry content", "section story", "div main text",
    "div page content", "",
)


def _element(part: str, inner: str) -> str:
    tag, _, names = part.partition(" ")
    return f'<{tag} class="{names}">{inner}</{tag}>' if names else f"<{tag}>{inner}</{tag}>" if tag else inner


def labelled_pages(count: int = TRAINING_PAGES, seed: int = 5) -> Iterator[tuple[str, list[int]]]:
    """Composed pages with a label for each block: 1 for main text."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        n = rng.randint(low, high)
        return " ".join("".join(rng.choices("aeionrst", k=rng.randint(2, 8))) for _ in range(n))

    def other(part: str) -> tuple[str, int]:
        if rng.random() < 0.25:
            texts = [words(1, 25) + rng.choice([".", ""])]
        elif re.search("comment|disqus|aside|notice|related", part):
            texts = [f"<p>{words(3, 60)}{rng.choice(['.', '.', ''])}</p>" for _ in range(rng.randint(1, 4))]
        elif rng.random() < 0.5:
            texts = [f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 8))]
        else:
            texts = [f"<{(t := rng.choice(['p', 'div', 'label', 'h3']))}>{words(1, 25)}{rng.choice(['.', ''])}</{t}>"
                     for _ in range(rng.randint(1, 3))]
        return _element(part, "".join(texts)), len(texts)

    for _ in range(count):
        pieces, labels = [], []

        def add(part: str):
            markup, n = other(part)
            pieces.append(markup)
            labels.extend([0] * n)

        for _ in range(rng.randint(0, 4)):
            add(rng.choice(OTHER_PARTS))
        outside, pieces = pieces, [f"<h1>{words(2, 12)}</h1>"]
        labels.append(1)
        for _ in range(rng.randint(1, 12)):
            if rng.random() < 0.1:
                add(rng.choice(OTHER_PARTS))
                continue
            tag = rng.choices(["p", "h2", "li", "blockquote", "pre", "td"], [14, 2, 2, 1, 1, 1])[0]
            text = words(1, 5) if tag == "h2" else words(1, rng.choice([6, 30, 90])) + "."
            pieces.append(f"<{tag}>{text}</{tag}>")
            labels.append(1)
        outside.append(_element(rng.choice(MAIN_PARTS), "".join(pieces)))
        pieces = outside
        for _ in range(rng.randint(0, 4)):
            add(rng.choice(OTHER_PARTS))
        wrapper = rng.choice(["", "", "div wrapper", "div container", "div page"])
        yield f"<html><body>{_element(wrapper, ''.join(pieces))}</body></html>", labels


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@functools.lru_cache(maxsize=1)
def train(rounds: int = 200, rate: float = 0.5, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights per feature and label, and per pair of neighbouring labels, by gradient ascent (Adagrad)."""
    pages = [
        ([(*ancestor_features(a), *text_features(t, n)) for a, t, n in leaf_blocks(page)], labels)
        for page, labels in labelled_pages()
    ]
    longest = max(len(blocks) for blocks, _ in pages)
    truth = np.full((len(pages), longest), -1)
    where, feature = [], []
    for i, (blocks, labels) in enumerate(pages):
        truth[i, : len(labels)] = labels
        for j, found in enumerate(blocks):
            where.extend([i * longest + j] * len(found))
            feature.extend(found)
    where, feature = np.array(where), np.array(feature)
    real = truth >= 0
    gold = np.stack([truth == 0, truth == 1], 2).astype(float)
    weights, moves = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    seen = [np.full((FEATURES, 2), 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(rounds):
        score = np.stack([np.bincount(where, weights[feature, k], real.size) for k in (0, 1)], 1).reshape(*real.shape, 2)
        forward, backward = score.copy(), np.zeros_like(score)
        for j in range(1, longest):
            reached = _log_sum(forward[:, j - 1, :, None] + moves, 1) + score[:, j]
            forward[:, j] = np.where(real[:, j, None], reached, forward[:, j - 1])
        for j in range(longest - 2, -1, -1):
            ahead = _log_sum(moves + (score[:, j + 1] + backward[:, j + 1])[:, None, :], 2)
            backward[:, j] = np.where(real[:, j + 1, None], ahead, 0)
        total = _log_sum(forward[:, -1], 1)
        chance = np.exp(forward + backward - total[:, None, None]) * real[:, :, None]
        pairs = np.exp(
            forward[:, :-1, :, None] + moves + (score + backward)[:, 1:, None, :] - total[:, None, None, None]
        ) * real[:, 1:, None, None]
        miss = (gold - chance).reshape(-1, 2)
        steps = [
            np.stack([np.bincount(feature, miss[where, k], FEATURES) for k in (0, 1)], 1) / len(pages) - decay * weights,
            (np.einsum("pja,pjb->ab", gold[:, :-1], gold[:, 1:]) - pairs.sum((0, 1))) / len(pages) - decay * moves,
        ]
        for value, step, past in zip((weights, moves), steps, seen):
            past += step**2
            value += rate * step / np.sqrt(past)
    return weights, moves


def main_blocks(page: str, weights: list[list[float]], moves: list[list[float]]) -> list[str]:
    """The texts of the blocks on the best label sequence that are main text."""
    blocks = list(leaf_blocks(page))
    best = (0.0, 0.0)
    back = []
    for i, (ancestors, text, linked) in enumerate(blocks):
        found = (*ancestor_features(ancestors), *text_features(text, linked))
        own = [sum(weights[f][k] for f in found) for k in (0, 1)]
        routes = [[best[a] + (moves[a][b] if i else 0.0) for a in (0, 1)] for b in (0, 1)]
        back.append([int(route[1] > route[0]) for route in routes])
        best = (max(routes[0]) + own[0], max(routes[1]) + own[1])
    label = int(best[1] > best[0])
    kept = []
    for (_, text, _), route in zip(reversed(blocks), reversed(back)):
        if label:
            kept.append(text)
        label = route[label]
    return kept[::-1]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url``, the main ``text`` with one line per block, and its length ``n_chars``."""
    weights, moves = (values.tolist() for values in train())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(main_blocks(page or "", weights, moves)) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    source = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html")
    return source.mapInArrow(work, "page_id long, url string, text string, n_chars long")
