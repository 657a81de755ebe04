"""Licence recognition by sentence rules (German, Manabe and Inoue, 2010), in built-in functions alone.

The legal sentences of a text are normalised and replaced by the identifiers of known sentences. Ordered
rules then turn sequences of identifiers into licences. The scan is one pass without a shuffle.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.llm.license_rules import (
    GRANT_CUES,
    KINDS,
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# Notices are wrapped over lines, so only a blank line ends a sentence that has no full stop.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\bv\.|\bver\.|\binc\.|\bltd\.)\s+|\n[^\p{L}\p{N}\n]*\n"
)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    stems: Sequence[str] = LEGAL_STEMS,
    cues: Sequence[str] = GRANT_CUES,
) -> DataFrame:
    """One row for each input row, with the licences found anywhere in its text.

    Columns are ``doc_id``; ``licenses``, in the order of the text; ``license`` and ``kind``, of the most
    restrictive of them; and ``sentence_ids``. A reservation of rights yields to any grant. A legal
    sentence that is not known is listed as ``unknown``, and no rule matches across it, so a licence
    with an added clause is not taken for the original. A null text, or one without a licence, has
    an empty ``licenses`` and a null ``license``.

    Whatever ``sentences`` match must hold one of the ``stems`` or ``cues``; the empty cue has every sentence
    read. A stem makes a sentence legal, whereas one with only a cue counts only if it is known.
    """
    by_restriction = sorted({(KINDS.index(rule.kind), rule.license) for rule in rules})
    kinds = F.create_map(
        *(
            F.lit(value)
            for kind, name in by_restriction
            for value in (name, KINDS[kind])
        )
    )
    lowered = F.col("lowered")
    ids = F.col("sentence_ids")
    nothing = F.array().cast("array<string>")
    identified = F.when(
        _contains_any(lowered, [*stems, *cues]),
        _match_legal_sentences(lowered, sentences, stems, cues),
    )
    return (
        docs.select("doc_id", F.lower("text").alias("lowered"))
        .withColumn("sentence_ids", identified.otherwise(nothing))
        .withColumn(
            "licenses",
            F.when(F.size(ids) > 0, _apply_rules(ids, rules)).otherwise(nothing),
        )
        .withColumn(
            "license",
            F.get(
                F.array_intersect(
                    F.lit([name for _, name in by_restriction]), "licenses"
                ),
                0,
            ),
        )
        .select(
            "doc_id",
            "licenses",
            "license",
            kinds[F.col("license")].alias("kind"),
            "sentence_ids",
        )
    )


def _contains_any(lowered: Column, stems: Sequence[str]) -> Column:
    return reduce(operator.or_, (lowered.contains(stem) for stem in stems))


def _normalise(sentence: Column) -> Column:
    spaced = F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    words = F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{N}.+]+", " "))
    return F.replace(words, F.lit("licence"), F.lit("license"))


def _match_legal_sentences(
    lowered: Column,
    sentences: Mapping[str, str],
    stems: Sequence[str],
    cues: Sequence[str],
) -> Column:
    """The identifiers of the text's legal sentences. A list of clauses may be one sentence with several."""

    def identifiers(sentence: Column) -> Column:
        places = (
            F.struct(
                F.regexp_instr(sentence, F.lit(pattern)).alias("place"),
                F.lit(name).alias("id"),
            )
            for name, pattern in sentences.items()
        )
        return F.sort_array(
            F.filter(F.array(*places), lambda found: found["place"] > 0)
        )["id"]

    def or_unknown(sentence: Column, ids: Column) -> Column:
        return F.when(
            (F.size(ids) == 0) & _contains_any(sentence, stems), F.lit([UNKNOWN])
        ).otherwise(ids)

    candidates = F.filter(
        F.split(lowered, _SENTENCE_END_PATTERN),
        lambda sentence: _contains_any(sentence, [*stems, *cues]),
    )
    known = F.transform(F.transform(candidates, _normalise), identifiers)
    return F.flatten(F.zip_with(candidates, known, or_unknown))


def _apply_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Write the identifiers as ``<a><b>``, and let each rule in turn replace its matches by ``{license}``."""
    sequence = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    steps = F.array(
        *(F.lit([_rule_pattern(rule), f"{{{rule.license}}}"]) for rule in rules)
    )
    rewritten = F.aggregate(
        steps, sequence, lambda left, step: F.regexp_replace(left, step[0], step[1])
    )
    return F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\{(.*?)\}")))


def _rule_pattern(rule: LicenseRule) -> str:
    steps = (step.partition("?") for step in rule.sentences.split())
    return "".join(f"(?:<{re.escape(name)}>){optional}" for name, optional, _ in steps)
