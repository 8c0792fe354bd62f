"""Rule-based licence detection by sentence matching (German et al., 2010), using only column expressions.

Each text is split into sentences, and each normalised sentence is mapped to the ids of the known licence
sentences it contains. Rules are then matched against that sequence in order of precedence, so a multi-sentence
licence is only detected when its sentences appear close together and in order. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from barflow.llm.columns import with_struct_fields
from barflow.llm.text import bind, or_empty
from barflow.operators.frames import record

_UNKNOWN = "?"
# Allow up to two unknown sentences, such as an address or a heading, between consecutive sentences of a rule.
_GAP = r"(?: \?){0,2} "


class LicenseRule(NamedTuple):
    """Detects a licence when any of its ``sequences`` of space-separated sentence ids occurs."""

    license: str
    category: str
    sequences: tuple[str, ...]


class LicenseCatalogue(NamedTuple):
    """Regexes for known ``sentences`` in normalised text, and ``rules`` in order of precedence.

    ``cues`` are prefilter keywords. Every known sentence contains one, so text without any is skipped cheaply.
    """

    cues: Sequence[str]
    sentences: Mapping[str, str]
    rules: Sequence[LicenseRule]


def _build_grant_pattern(name: str) -> str:
    """Build a regex that matches a licence grant, excluding negations and passing mentions."""
    verb = r"(?<!not )(?<!not be )(?<!never )(?<!longer )(?:licensed|released|distributed|available|published|it)"
    return rf"(?:{verb} under|license identifier|governed by|subject to) (?:the terms of )?(?:the |an? )?(?:{name})"


def _build_versioned_pattern(name: str, version: str) -> str:
    return _build_grant_pattern(
        rf"(?:gnu )?(?:{name})(?: [a-z ]{{0,80}}?)?v?(?:{version})"
    )


def _build_creative_commons_pattern(*terms: str) -> str:
    long_forms = {
        "nc": "non ?commercial",
        "sa": "share ?alike",
        "nd": "no ?deriv[a-z]*",
    }
    required_terms = "".join(f" (?:{term}|{long_forms[term]})" for term in terms)
    any_term = "|".join([*long_forms, *long_forms.values()])
    return _build_grant_pattern(
        f"(?:cc by|creative commons attribution){required_terms}(?! (?:{any_term}) )"
    )


# Distinctive phrases from public licence texts and their standard notices.
_SENTENCE_PATTERNS = {
    "agpl3_notice": _build_versioned_pattern(
        "affero general public license|agpl", r"3(?:\.0)?"
    ),
    "gpl3_notice": _build_versioned_pattern("general public license|gpl", r"3(?:\.0)?"),
    "gpl2_notice": _build_versioned_pattern("general public license|gpl", r"2(?:\.0)?"),
    "lgpl3_notice": _build_versioned_pattern(
        "lesser general public license|lgpl", r"3(?:\.0)?"
    ),
    "lgpl2_notice": _build_versioned_pattern(
        "lesser general public license|lgpl", r"2\.1"
    ),
    "mpl2_notice": _build_versioned_pattern("mozilla public license|mpl", r"2(?:\.0)?"),
    "apache2_notice": _build_versioned_pattern("apache", r"2(?:\.0)?"),
    "mit_notice": _build_grant_pattern("mit"),
    "isc_notice": _build_grant_pattern("isc"),
    "bsd3_notice": _build_grant_pattern("bsd 3 clause|3 clause bsd|new bsd"),
    "bsd2_notice": _build_grant_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "cc_by_nc_nd_notice": _build_creative_commons_pattern("nc", "nd"),
    "cc_by_nc_sa_notice": _build_creative_commons_pattern("nc", "sa"),
    "cc_by_nc_notice": _build_creative_commons_pattern("nc"),
    "cc_by_nd_notice": _build_creative_commons_pattern("nd"),
    "cc_by_sa_notice": _build_creative_commons_pattern("sa"),
    "cc_by_notice": _build_creative_commons_pattern(),
    "cc0_notice": _build_grant_pattern("cc0|creative commons zero"),
    "unlicense_dedication": "free and unencumbered software released into the public domain",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "copyright notice and this permission notice shall be included in all copies",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without specific",
    "as_is": "software is provided (?:by [a-z ]{1,80} )?as is",
    "rights_reserved": "all rights reserved",
}
# Most restrictive first. "All rights reserved" is checked last because it often precedes an open-source licence.
_RULES = (
    LicenseRule("CC-BY-NC-ND", "non_commercial", ("cc_by_nc_nd_notice",)),
    LicenseRule("CC-BY-NC-SA", "non_commercial", ("cc_by_nc_sa_notice",)),
    LicenseRule("CC-BY-NC", "non_commercial", ("cc_by_nc_notice",)),
    LicenseRule("CC-BY-ND", "no_derivatives", ("cc_by_nd_notice",)),
    LicenseRule("AGPL-3.0", "copyleft", ("agpl3_notice",)),
    LicenseRule("GPL-3.0", "copyleft", ("gpl3_notice",)),
    LicenseRule("GPL-2.0", "copyleft", ("gpl2_notice",)),
    LicenseRule("CC-BY-SA", "copyleft", ("cc_by_sa_notice",)),
    LicenseRule("LGPL-3.0", "weak_copyleft", ("lgpl3_notice",)),
    LicenseRule("LGPL-2.1", "weak_copyleft", ("lgpl2_notice",)),
    LicenseRule("MPL-2.0", "weak_copyleft", ("mpl2_notice",)),
    LicenseRule("Apache-2.0", "permissive", ("apache2_notice",)),
    LicenseRule("CC-BY", "permissive", ("cc_by_notice",)),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd3_notice", "bsd_permission bsd_source bsd_binary bsd_endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        ("bsd2_notice", "bsd_permission bsd_source bsd_binary as_is"),
    ),
    LicenseRule("MIT", "permissive", ("mit_notice", "mit_permission mit_condition")),
    LicenseRule("ISC", "permissive", ("isc_notice", "isc_permission as_is")),
    LicenseRule("CC0", "public_domain", ("cc0_notice",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense_dedication",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights_reserved",)),
)
_PREFILTER_KEYWORDS = (
    "licen",
    "under",
    "governed",
    "subject",
    "software",
    "permission",
    "redistribution",
    "reserved",
)
CATALOGUE = LicenseCatalogue(_PREFILTER_KEYWORDS, _SENTENCE_PATTERNS, _RULES)


def with_licenses(
    docs: DataFrame, catalogue: LicenseCatalogue = CATALOGUE, text_col: str = "text"
) -> DataFrame:
    """Add ``license_sentences`` in order of appearance, all matching ``licenses`` in order of precedence, and the
    ``license`` and ``license_category`` of the highest-precedence match.

    Matching is case-insensitive, scans the full text, and tolerates line wrapping and comment markers. If nothing
    matches, as with null or empty text, the arrays are empty, the licence is null and the category is ``unknown``.
    """

    def has_keyword(lower_text: Column) -> Column:
        return exists(
            lit(list(catalogue.cues)), lambda keyword: lower_text.contains(keyword)
        )

    def classify_sentence(sentence: Column) -> Column:
        matched_ids = bind(
            _normalize_sentence(sentence),
            lambda normalized: _match_known_sentences(normalized, catalogue.sentences),
        )
        return when(has_keyword(sentence), matched_ids).otherwise(lit([_UNKNOWN]))

    def extract_sentence_ids(lower_text: Column) -> Column:
        return when(
            has_keyword(lower_text),
            flatten(transform(_split_sentences(lower_text), classify_sentence)),
        ).otherwise(array())

    sentence_ids = bind(lower(or_empty(text_col)), extract_sentence_ids)
    return with_struct_fields(
        docs, bind(sentence_ids, lambda ids: _apply_rules(ids, catalogue.rules))
    )


def _split_sentences(lower_text: Column) -> Column:
    """Split on terminal punctuation followed by whitespace (except "v.") and on blank or empty comment lines."""
    parts = split(lower_text, r"[.!?](?<!\bv\.)\s|\n[ \t\r*#/;-]*+\n")
    return F.filter(parts, lambda part: part.rlike(r"\p{L}"))


def _normalize_sentence(sentence: Column) -> Column:
    """Reduce a sentence to words and version numbers, separated and padded by single spaces."""
    cleaned = regexp_replace(sentence, r"[^\p{L}0-9.]+|(?<![0-9])\.|\.(?![0-9])", " ")
    padded = regexp_replace(concat(lit(" "), cleaned, lit(" ")), " +", " ")
    return replace(padded, lit("licenc"), lit("licens"))


def _match_known_sentences(normalized: Column, patterns: Mapping[str, str]) -> Column:
    matches = [
        record(at=regexp_instr(normalized, lit(f" {pattern} ")), id=name)
        for name, pattern in patterns.items()
    ]
    matched_ids = sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))[
        "id"
    ]
    return bind(
        matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(lit([_UNKNOWN]))
    )


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    def match_rules(joined_ids: Column) -> Column:
        def evaluate_rule(rule: LicenseRule) -> Column:
            pattern = "|".join(
                _GAP.join(sequence.split()) for sequence in rule.sequences
            )
            return when(
                joined_ids.rlike(rf"\b(?:{pattern})\b"),
                record(license=rule.license, category=rule.category),
            )

        return F.filter(
            array(*map(evaluate_rule, rules)), lambda match: match.isNotNull()
        )

    def build_result(matches: Column) -> Column:
        return record(
            license=get(matches, 0)["license"],
            license_category=coalesce(get(matches, 0)["category"], lit("unknown")),
            licenses=matches["license"],
            license_sentences=array_remove(sentence_ids, _UNKNOWN),
        )

    return bind(bind(array_join(sentence_ids, " "), match_rules), build_result)
