"""Quality rules: repetition counts, and bands of compression ratios.

Repetitive text compresses far better than prose, and random text hardly at all. The
ratio also grows with length, so each band of lengths has limits of its own. Fixed
chunks are judged like whole documents, which finds a junk passage in a long text.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.llm.batches import map_batches

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CHUNK_BYTES = 4096
# Share of a text's bytes in chunks beyond their limits. Good documents have hardly any such chunk.
MAX_JUNK_SHARE = 0.05
# UTF-8 bytes from which the limits hold, least and most ratio of plain to compressed size.
Bands = tuple[tuple[int, float, float], ...]
RATIO_BANDS: Bands = (
    (0, 0.0, 3.0),
    (100, 0.9, 3.0),
    (300, 1.15, 3.5),
    (1000, 1.3, 4.0),
    (3000, 1.4, 4.5),
    (10000, 1.4, 6.0),
)


def word_ids(words: list) -> np.ndarray:
    """Numbers for words, equal where the words are."""
    seen: dict = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words lie in a run of ``window`` words that the text has twice or more."""
    if len(words) <= window:
        return 0
    codes = ids = word_ids(words)
    for k in range(1, window):
        codes = np.unique(codes[:-1] * len(words) + ids[k:], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(codes)[codes] > 1)
    return sum(min(window, after - at) for at, after in pairwise([*again.tolist(), len(words)]))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


def in_band(size: int, packed: int, bands: Bands = RATIO_BANDS) -> bool:
    """Whether a text of ``size`` bytes that compresses to ``packed`` is within its limits."""
    least, most = next((low, high) for start, low, high in reversed(bands) if size >= start)
    return least <= size / packed <= most


def limits_at(size: int) -> tuple[float, float]:
    """The general limits for a text of ``size`` bytes."""
    return next((low, high) for start, low, high in reversed(RATIO_BANDS) if size >= start)


def fit_bands(docs: DataFrame, labels: DataFrame, share: float = 0.99, slack: float = 1.02, least_texts: int = 25) -> Bands:
    """Bands of lengths with the ratio that hardly any document labelled good exceeds.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good; all of them count. Two bands cover each doubling of length. A band's limit is the ratio that ``share`` of its
    texts keep within, times ``slack``; one with fewer than ``least_texts`` keeps the general limit.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()

    def measure(batch: dict[str, list]) -> dict[str, list]:
        packer, raw = zstandard.ZstdCompressor(level=3), [text.encode() for text in batch["text"]]
        return {"doc_id": batch["doc_id"], "band": [int(2 * np.log2(len(r))) for r in raw], "ratio": [len(r) / len(packer.compress(r)) for r in raw]}

    # Texts are measured where they lie; only the figures meet the labels.
    texts = docs.where("text != ''").select("doc_id", "text")
    measured = map_batches(texts, measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, band int, ratio double")
    found = measured.join(good, "doc_id", "left_semi").groupBy("band").agg(
        F.count("*").alias("n"), F.percentile_approx("ratio", share).alias("most")).collect()
    limits = {r.band: r.most * slack for r in found if r.n >= least_texts}
    starts = sorted({start for start, _, _ in RATIO_BANDS} | {s for b in limits for s in (band_start(b), band_start(b + 1))})
    return tuple((start, limits_at(start)[0], limits.get(int(2 * np.log2(max(1, start))), limits_at(start)[1])) for start in starts)


def band_start(band: int) -> int:
    """The first length of a band."""
    return int(np.ceil(2 ** (band / 2)))


def judge_quality(docs: DataFrame, text_column: str = "text", bands: Bands = RATIO_BANDS) -> DataFrame:
    """``docs`` with counts, compression ratio and whether to keep each document.

    Words are runs without ASCII white space. Adds ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 50
    words, or over half of them in repeated three-word runs), ``ratio``, ``junk_chunks`` (the
    share of 4096-byte chunks beyond their limits) and ``kept``. A document is rejected if such
    chunks hold over a twentieth of its bytes. ``bands`` are the limits for whole documents, general
    ones or those of ``fit_bands``; chunks always have the general ones. A null text counts as empty and is rejected. Columns with these names are replaced.
    """
    added = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
             "n_repeat_words": "long", "base_failed": "boolean", "ratio": "double", "junk_chunks": "double",
             "kept": "boolean"}
    docs = docs.drop(*added)

    def judge(batch: dict[str, list]) -> dict[str, list]:
        packer = zstandard.ZstdCompressor(level=3)
        rows = []
        for text in batch[text_column]:
            raw = (text or "").encode()
            words = raw.split()
            joined = b"".join(words)
            repeated = repeated_words(words)
            failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
            packed = len(packer.compress(raw))
            chunks = [raw[i:i + CHUNK_BYTES] for i in range(0, len(raw), CHUNK_BYTES)]
            junk = [len(c) for c in chunks if not in_band(len(c), len(packer.compress(c)))]
            rows.append((len(words), len(joined.translate(None, CONTINUATION)),
                         len(raw) - len(raw.translate(None, SYMBOLS)), repeated_lines(raw), repeated, failed,
                         len(raw) / packed, len(junk) / max(1, len(chunks)),
                         not failed and in_band(len(raw), packed, bands) and sum(junk) <= MAX_JUNK_SHARE * len(raw)))
        return batch | dict(zip(added, map(list, zip(*rows, strict=True)), strict=True))

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                        *(f"{name} {kind}" for name, kind in added.items())])
    return map_batches(docs, judge, schema)
