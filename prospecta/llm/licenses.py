"""License scans with a positional index of rare words.

License templates are word sequences. The index holds, for each template, its rarest
words by the corpus' own document frequencies and their places in the template. A
file's words are looked up in the index once; a template can only stand at a place where
its rare words lie at the right distances from each other. Places that pass are
verified word by word.

Short phrases name a license by themselves. Longer notices may be incomplete: they
count when their key phrase stands in the text and enough of the indexed words lie in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RARE_WORDS = 4


@dataclass(frozen=True)
class Template:
    """A license text: ``words`` in order and, of a longer notice, the phrase it must hold."""

    label: str
    words: tuple[str, ...]
    key_phrase: tuple[str, ...] = ()
    phrase: bool = False


def phrase(label: str, text: str) -> Template:
    return Template(label, tuple(text.split()), tuple(text.split()), True)


def notice(label: str, text: str, key_phrase: str) -> Template:
    return Template(label, tuple(text.split()), tuple(key_phrase.split()))


PHRASES = (
    phrase("mit", "under the mit license"),
    phrase("apache-2", "apache license version 2"),
    phrase("cc-by-nc", "cc by nc"),
)

# Opening words of widely used license notices, in lower case without punctuation.
NOTICES = (
    notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files",
        "permission is hereby granted free of charge",
    ),
    notice(
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file except in "
        "compliance with the license",
        "licensed under the apache license",
    ),
    notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    notice(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation",
        "gnu general public license",
    ),
    notice(
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license",
    ),
    notice(
        "cc-by-nc",
        "this work is licensed under a creative commons attribution noncommercial license",
        "creative commons attribution noncommercial",
    ),
)


def words_of(text: Column | str) -> Column:
    """Words of a text in order: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), "")


def document_frequencies(words: DataFrame, templates: tuple[Template, ...]) -> dict[str, int]:
    """In how many rows of ``words`` each template word occurs; the result is as long as the templates."""
    vocabulary = sorted({w for t in templates for w in t.words})
    found = (
        words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
        .groupBy("word")
        .count()
    )
    return {word: 0 for word in vocabulary} | {r["word"]: r["count"] for r in found.collect()}


def rarest(template: Template, frequency: dict[str, int]) -> list[tuple[int, str]]:
    """Places and words that the index holds of a template, the rarest word first."""
    places = sorted(enumerate(template.words), key=lambda p: (frequency[p[1]], p[0]))
    return places[:RARE_WORDS]


def scan_licenses(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: tuple[Template, ...] = PHRASES,
    notices: tuple[Template, ...] = NOTICES,
    least_share: float = 0.5,
) -> DataFrame:
    """One row for each row of ``documents`` with the licenses that its whole text names.

    ``n_words``; ``n_base``, all places where a phrase stands; ``first_word`` and
    ``last_word``, the smallest and largest of those places (words from 0, null if none);
    ``base_labels`` of the phrases and ``labels`` of phrases and notices (distinct,
    sorted, comma-joined, empty if none); ``score``, 1 for a phrase, else the largest share
    of a notice's rare words in place. A null text counts as empty; a repeated row
    gives a repeated result.
    """
    templates = (*phrases, *notices)
    words = documents.select(F.col(id_column).alias("id"), words_of(text_column).alias("words"))
    frequency = document_frequencies(words, templates)
    index = [rarest(t, frequency) for t in templates]
    indexed = sorted({word for places in index for _, word in places})

    # (word, place) of every indexed word; all that follows works on these few.
    rows = words.select(
        "id",
        "words",
        F.filter(
            F.transform("words", lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("at")))),
            lambda hit: hit.isNotNull(),
        ).alias("hits"),
    )

    def places(word: str, offset: int) -> Column:
        """Where the template would start for each hit of a word at ``offset``."""
        own = F.filter("hits", lambda h: h["word"] == word)
        return F.transform(own, lambda h: h["at"] - offset)

    def verified(starts: Column, sequence: tuple[str, ...]) -> Column:
        """The starts at which the text holds the whole sequence."""
        whole = F.array(*map(F.lit, sequence))
        return F.filter(starts, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(sequence)) == whole))

    def most_votes(votes: Column) -> Column:
        """How many indexed words agree on one start, at most."""
        return F.array_max(F.transform(F.array_distinct(votes), lambda s: F.size(F.filter(votes, lambda x: x == s))))

    starts, shares = [], []
    for template, rare in zip(templates, index):
        if template.phrase:
            start = places(rare[0][1], rare[0][0])
            for offset, word in rare[1:]:
                start = F.array_intersect(start, places(word, offset))
            starts.append(verified(start, template.words))
            continue
        # Votes for each start: one for each indexed word that lies in place.
        votes = F.flatten(F.array(*[F.array_distinct(places(word, offset)) for offset, word in rare]))
        shares.append((template, F.coalesce(most_votes(votes) / len(rare), F.lit(0.0))))
    return _report(rows, phrases, starts, shares, id_column, least_share)


def _report(rows, phrases, starts, shares, id_column, least_share) -> DataFrame:
    names = [f"start{i}" for i in range(len(starts))]
    found = rows.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        *[s.alias(n) for s, n in zip(starts, names)],
        *[
            F.when(
                (share >= least_share)
                & F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).contains(
                    f" {' '.join(template.key_phrase)} "
                ),
                share,
            ).otherwise(0.0).alias(f"share{i}")
            for i, (template, share) in enumerate(shares)
        ],
    )
    base = F.flatten(F.array(*names))
    base_labels = [F.when(F.size(n) > 0, F.lit(p.label)) for n, p in zip(names, phrases)]
    more = [F.when(F.col(f"share{i}") > 0, F.lit(t.label)) for i, (t, _) in enumerate(shares)]

    def joined(labels: list[Column]) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")

    return found.select(
        F.col("id").alias(id_column),
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"),
        F.array_max(base).cast("long").alias("last_word"),
        joined(base_labels).alias("base_labels"),
        joined([*base_labels, *more]).alias("labels"),
        F.when(F.size(base) > 0, 1.0)
        .otherwise(F.greatest(F.lit(0.0), *[F.col(f"share{i}") for i in range(len(shares))]))
        .alias("score"),
    )
