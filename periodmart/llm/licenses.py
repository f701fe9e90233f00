"""Licence scans with a positional index of rare words.

Every notice of the catalogue is indexed under the rarest words of its key phrase, by how few
notices hold them, each with its place in the notice. A file's rare licence words are looked
up there; a place in the file less the place in the notice says where the notice would start.
Only starts on which all of a notice's rare words agree are followed: the words there are
compared place by place, and a notice only counts if its whole key phrase stands in it. The
index is one map for all notices, so a larger catalogue adds no expressions. All of it is
done within a row: nothing is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RARE_WORDS = 3  # indexed for each notice, if its key phrase has as many
# A posting holds a notice's number, from 1, in its upper bits and a start, moved up to stay positive, in the lower ones.
NOTICE_BITS, START_ZERO = 40, 1 << 20


@dataclass(frozen=True)
class Notice:
    """Words that announce a licence. ``key`` must stand in a copy; without it, the whole text."""

    label: str
    text: str
    key: str = ""


PHRASES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)

NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files", "free of charge to any person obtaining"),
    Notice("gpl-3.0", "this work is licensed under the gnu general public license version 3",
           "general public license version 3"),
    Notice("gpl-2.0", "this work is licensed under the gnu general public license version 2",
           "general public license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "source and binary forms"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
)


def words_of(text: str) -> list[str]:
    """The text's words: runs of ASCII letters, digits and characters beyond ASCII."""
    return [w for w in re.split(SEPARATORS, text.translate(str.maketrans(UPPER, LOWER))) if w]


def rarity(notices: Sequence[Notice]) -> dict[str, float]:
    """Inverse document frequency of each word of the catalogue."""
    counts = Counter(w for n in notices for w in set(words_of(n.text)))
    return {w: math.log((1 + len(notices)) / c) for w, c in counts.items()}


def key_start(notice: Notice) -> int:
    """Where in a notice its key phrase starts."""
    words, key = words_of(notice.text), words_of(notice.key or notice.text)
    return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


def index_words(notice: Notice, idf: dict[str, float], n: int = 1) -> list[tuple[str, int]]:
    """The ``n`` rarest words of a notice's key phrase, long ones first, with their places in the notice."""
    first, key = key_start(notice), words_of(notice.key or notice.text)
    places = {w: first + i for i, w in reversed(list(enumerate(key)))}
    return sorted(places.items(), key=lambda p: (-idf[p[0]], -len(p[0]), p[1]))[:n]


def read_notices(catalogue: DataFrame) -> tuple[Notice, ...]:
    """Notices from a table of ``label``, ``text`` and ``key``, which may be null; rows without label or words are left out.

    A catalogue of licences is small: it becomes part of the query's plan.
    """
    rows = catalogue.select("label", "text", "key").where("label is not null and text is not null").collect()
    return tuple(Notice(r.label, r.text, r.key or "") for r in rows if words_of(r.text))


def places_of(words: Column, among: Sequence[str]) -> Column:
    """Where in ``words`` one of ``among`` stands, from 0."""
    marked = F.transform(words, lambda w, i: F.when(w.isin(list(among)), i))
    return F.filter(marked, lambda i: i.isNotNull())


def starts_of(notice: Notice, words: Column, rare: Column, idf: dict[str, float]) -> Column:
    """Where in ``words`` a notice would start, judging by its rarest word's places."""
    (word, offset), = index_words(notice, idf)
    here = F.filter(rare, lambda i: F.get(words, i) == word)
    return F.transform(here, lambda i: i - offset)


def stands_at(words: Column, start: Column, phrase: Sequence[str]) -> Column:
    """Whether ``phrase`` stands in ``words`` from ``start`` on."""
    same = [F.get(words, start + i).eqNullSafe(word) for i, word in enumerate(phrase)]
    whole = start >= 0
    for test in same:
        whole = whole & test
    return whole


def constants(values: Iterable[object], kind: str = "string", separator: str = " ") -> Column:
    """An array of constants, made from one literal, as thousands of them are slow to build."""
    return F.split(F.lit(separator.join(map(str, values))), separator).cast(f"array<{kind}>")


def postings(notices: Sequence[Notice], idf: dict[str, float]) -> Column:
    """A map from each indexed word to its postings, as text."""
    found: dict[str, list[int]] = defaultdict(list)
    for number, notice in enumerate(notices, 1):
        for word, offset in index_words(notice, idf, RARE_WORDS):
            found[word].append((number << NOTICE_BITS) + START_ZERO - offset)
    return F.map_from_arrays(constants(found), constants((" ".join(map(str, p)) for p in found.values()), separator="\n"))


def agreed_starts(starts: Column, notices: Sequence[Notice], idf: dict[str, float]) -> Column:
    """Of sorted ``starts``, one for each posting met, those on which all rare words of a notice agree."""
    needed = constants([0, *(len(index_words(n, idf, RARE_WORDS)) for n in notices)], "int")
    return F.filter(starts, lambda s, i: F.get(starts, i + F.get(needed, notice_of(s)) - 1) == s)


def notice_of(start: Column) -> Column:
    return F.shiftright(start, NOTICE_BITS).cast("int")


def agreement(words: Column, found: Column, notices: Sequence[Notice], idf: dict[str, float]) -> Column:
    """Share of a notice's words, by rarity, that stand in their places from a start on; 0 without its key."""
    texts = [words_of(n.text) for n in notices]
    number = notice_of(found) - 1
    start = (found.bitwiseAND(F.lit((1 << NOTICE_BITS) - 1)) - START_ZERO).cast("int")

    def listed(values: Sequence[Sequence[object]]) -> Column:
        """The notice's own entry of ``values``."""
        return F.split(F.get(constants((" ".join(map(str, v)) for v in values), separator="\n"), number), " ")

    weighted = F.zip_with(listed(texts), listed([[idf[w] for w in t] for t in texts]).cast("array<double>"),
                          lambda word, weight: F.struct(word.alias("word"), weight.alias("weight")))
    standing = F.transform(weighted, lambda w, i: F.when(F.get(words, start + i) == w.word, w.weight).otherwise(0.0))
    total = F.get(constants((sum(idf[w] for w in t) for t in texts), "double"), number)
    key_at = start + F.get(constants(map(key_start, notices), "int"), number)
    key = F.transform(listed([words_of(n.key or n.text) for n in notices]),
                      lambda word, i: F.get(words, key_at + i).eqNullSafe(word))
    share = F.aggregate(standing, F.lit(0.0), lambda a, b: a + b) / total
    return F.when(F.forall(key, lambda same: same), F.least(share, F.lit(1.0))).otherwise(0.0)


def scan_licenses(docs: DataFrame, phrases: Sequence[Notice] = PHRASES, notices: Sequence[Notice] = NOTICES,
                  threshold: float = 0.6, text_column: str = "text") -> DataFrame:
    """``docs`` with the licences that each text names.

    Adds ``n_words``; ``n_base``, the places where a phrase stands, with ``first_word`` and
    ``last_word``, the smallest and largest (words from 0, null without any);
    ``base_labels``, the phrases' labels; ``labels``, with those of all notices that agree
    to ``threshold``; and ``score``, the best agreement (1 for a phrase). Labels are
    distinct, sorted and joined by commas. Only A-Z are lower-cased. A null text counts as
    empty: no words, no labels. Columns with these names are replaced.
    """
    idf = rarity([*phrases, *notices])
    first_words = sorted({index_words(n, idf)[0][0] for n in (*phrases, *notices)})
    index = sorted({w for n in (*phrases, *notices) for w, _ in index_words(n, idf, RARE_WORDS)})
    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    kept = docs.drop(*added)
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), UPPER, LOWER)
    own = "_" * max(map(len, kept.columns), default=0)  # names with it are longer than any column's
    words, rare, starts = (F.col(f"{own}_{part}") for part in ("words", "places", "starts"))

    def exact(phrase: Notice) -> Column:
        expected = words_of(phrase.text)
        return F.filter(starts_of(phrase, words, rare, idf), lambda s: stands_at(words, s, expected))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(labels))), ",")

    split = kept.withColumn(f"{own}_words", F.filter(F.split(text, SEPARATORS), lambda w: w != ""))
    # Most texts have no notice's rarest word; the rest of the work is skipped for them.
    looked_up = split.withColumn(f"{own}_places", F.when(
        F.exists(words, lambda w: w.isin(first_words)), places_of(words, index)))
    found = looked_up.withColumn(f"{own}_phrases", F.when(F.size(rare) > 0, F.array(*map(exact, phrases))))
    scores = F.array().cast("array<struct<label:string,score:double>>")
    if notices:
        by_word, labels = postings(notices, idf), F.lit([n.label for n in notices])
        met = F.flatten(F.array_compact(F.transform(rare, lambda i: F.transform(
            F.split(F.try_element_at(by_word, F.get(words, i)), " ").cast("array<bigint>"), lambda p: p + i))))
        found = found.withColumn(f"{own}_starts", F.array_sort(met))
        found = found.withColumn(f"{own}_scores", F.transform(agreed_starts(starts, notices, idf), lambda s: F.struct(
            F.get(labels, notice_of(s) - 1).alias("label"), agreement(words, s, notices, idf).alias("score"))))
        scores = F.coalesce(F.col(f"{own}_scores"), scores)
    by_phrase = F.col(f"{own}_phrases")
    places = F.coalesce(F.flatten(by_phrase), F.array().cast("array<int>"))
    base = F.array(*(F.when(F.size(F.get(by_phrase, F.lit(i))) > 0, p.label) for i, p in enumerate(phrases)))
    more = F.transform(F.filter(scores, lambda s: s.score >= threshold), lambda s: s.label)
    score = F.greatest(F.when(F.size(places) > 0, 1.0).otherwise(0.0),
                       F.coalesce(F.array_max(F.transform(scores, lambda s: s.score)), F.lit(0.0)))
    return found.select(
        *kept.columns, F.size(words).cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, more)).alias("labels"), score.alias("score"))
