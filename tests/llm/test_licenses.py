"""Test the token automaton against regexes, and licence detection with fictional holders and modified wording."""

import re
from itertools import product

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_templates import Template
from tallyhouse.llm.licenses import find_licenses
from tallyhouse.llm.token_automaton import TokenAutomaton
from tests.llm.corpus import documents, make_edge_case_docs, write_corpus
from tests.support import bag, to_tuples

ISC = """ * Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
 * hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
 *
 * The software is provided "as is" and Example Widgets Ltd. disclaims all warranties with regard to this software
 * including all implied warranties of merchantability and fitness. In no event shall Jo Example be liable for any
 * special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or
 * profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection
 * with the use or performance of this software."""
EXPECTED_LICENSES = {
    ISC: {"isc"},
    ISC.replace("and/or", "and"): {"isc"},
    ISC.replace("any purpose", "any non-commercial purpose"): set(),
    ISC.replace("with or without", "without"): set(),
    ISC.replace("Jo Example", ""): set(),
    ISC.replace("Jo Example", "Jo Example " * 30): set(),
    ISC[:-10]: set(),
    "Licensed under CC BY-NC 4.0. All rights reserved.": {
        "cc-by-nc",
        "all-rights-reserved",
    },
    "available under a Creative Commons Attribution-ShareAlike License": {"cc-by-sa"},
    "# SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "Distributed under the terms of the MIT licence": {"mit"},
    "released under the GNU Lesser General Public License v3": {"gpl", "lgpl"},
    "Licensed under the Apache 2.0 license": {"apache"},
    "We permit licenses for an apache helicopter": set(),
}


def test_automaton_matches_equivalent_regex():
    markup = """<<beginOptional>>b<<endOptional>> A, <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>>
        <<var;name="x";match="a|c c">> <<var;name="y";original="b";match=".{0,3}">> b"""
    automaton = TokenAutomaton([markup])
    pattern = re.compile("b?a(bc?)?(a|cc).{0,2}b")
    for letters in product("abc", repeat=8):
        matches = automaton.match(letter.encode() for letter in letters)
        assert bool(matches) == bool(pattern.match("".join(letters)))
        assert all(
            pattern.fullmatch("".join(letters[:match_length]))
            for match_length, _ in matches.values()
        )


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        '<<var;match=".+">> a',
        'a <<var;match="[0-9]+">>',
        "a <<unknown>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton([markup])


def test_allows_variation_only_in_optional_and_replaceable_regions(spark):
    licenses_df = find_licenses(documents(spark, enumerate(EXPECTED_LICENSES))).select(
        "text", "licenses.label"
    )
    assert {
        text: set(labels) for text, labels in to_tuples(licenses_df)
    } == EXPECTED_LICENSES


def test_custom_templates_match_only_within_document_boundaries(spark):
    docs_df = documents(
        spark, [(1, "for internal"), (2, "use, Confidential"), (3, "internal use")]
    )
    templates = [
        Template("internal", "notice", "internal use"),
        Template("secret", "notice", "confidential"),
    ]
    licenses_df = find_licenses(
        docs_df.orderBy("doc_id").coalesce(1), templates
    ).selectExpr("doc_id", "inline(licenses)")
    assert bag(licenses_df) == bag(
        [(2, "secret", "notice", 1, 1, 0.25), (3, "internal", "notice", 0, 2, 0.4)]
    )


def test_license_name_counts_and_positions_match_naive_search(spark, tmp_path):
    license_names = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    texts = [
        "MIT mit-LICENSE_apache\nlicense general public general Public license MIT License"
    ]
    texts += ["mit licenseé", "mİt license"]
    docs = [*enumerate([*EXPECTED_LICENSES, *texts]), *make_edge_case_docs()]
    expected = []
    for doc_id, text in docs:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        candidates = product(range(len(words)), license_names.items())
        matches = {
            start: label
            for start, (label, name) in candidates
            if words[start : start + len(name)] == name
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    assert bag(
        queries.license_labels(spark, write_corpus(tmp_path, docs)).drop(
            "labels", "score"
        )
    ) == bag(expected)
