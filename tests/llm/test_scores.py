"""Quality, toxicity, licence, URL and language-model results on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from sokvik.llm import language_model, license_rules, quality_rules, toxicity, url_filter


def test_language_model_equals_direct_counts(documents):
    pick = random.Random(5)
    texts = [" ".join(pick.choice("abcdefgh") * pick.choice((1, 1, 2)) for _ in range(pick.randrange(30))) for _ in range(60)]
    texts += [None, "", "Ä ä\tA", "unseen words"]
    docs = documents(texts)
    found = {r["doc_id"]: r for r in language_model.held_out_scores(docs).collect()}
    tokens = {i: [*(w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w), None]
              for i, t in enumerate(texts, 1)}
    train = [t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    seen = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["<s>", *t], t))
    after = Counter(b for _, b in pairs)
    of = lambda counts: language_model.discounts([sum(v == k for v in counts.values()) for k in (1, 2, 3, 4)])
    d2, d1 = of(pairs), of(after)
    unseen = sum(d1[min(3, n)] for n in after.values()) / len(pairs) / (len(seen) + 1)

    def chance(a, b):
        lower = (after[b] - d1[min(3, after[b])]) / len(pairs) + unseen
        follow = {w: n for (v, w), n in pairs.items() if v == a}
        if not follow:
            return lower
        n, total = follow.get(b, 0), sum(follow.values())
        return (n - d2[min(3, n)] + sum(d2[min(3, m)] for m in follow.values()) * lower) / total

    assert sum(chance("a", b) for b in seen) + chance("a", "never") == pytest.approx(1)
    for i, t in tokens.items():
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(w in seen for w in t), sum(seen.values()))
        assert r["score"] == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["<s>", *t], t)))
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / (sum(seen.values()) + len(seen) + 1)) for w in t))


def test_words_longer_than_a_piece_are_hashed_whole():
    texts = ["ab " * 50, "x" * 500 + " y", "", "\n a"]
    whole, small = (language_model.WordHasher(n).tokens(texts) for n in (10_000, 16))
    assert (whole[0] == small[0]).all() and (whole[1] == [51, 3, 1, 2]).all()


def test_statistics_and_learnt_rules(spark, documents):
    pick = random.Random(2)
    good = [" ".join(f"w{pick.randrange(9999)}" for _ in range(80)) for _ in range(60)]
    poor = [" ".join(f"w{pick.randrange(9999)}##" for _ in range(80)) for _ in range(30)]
    docs = documents([*good, *poor, None, "", "a b c a b c\nx\nx\n \n"])
    labels = spark.createDataFrame([(i, int(i <= 60)) for i in range(1, 91)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert [i for i in found if found[i]["kept"]] == [i for i in found if i <= 60] and len(found) == 93
    last = found[93]
    assert (last["n_words"], last["word_chars"], last["n_dup_lines"], last["n_repeat_words"]) == (8, 8, 1, 6)
    unlabelled = quality_rules.judge_quality(docs, labels.where("false"))
    assert {r["rule"] for r in unlabelled.collect()} == {0}


# The insults and their disguises are made up for the test.
def test_disguised_words_are_restored(spark, documents):
    pick = random.Random(4)
    plain = [" ".join(pick.choice(["garden", "river", "window", "summer", "letter"]) for _ in range(20)) for _ in range(200)]
    texts = [t + (" grumbler" if i % 4 == 0 else "") for i, t in enumerate(plain)]
    texts += ["a gr0mbler", "you grumb1er", "g r u m b l e r here", "river 555-1234 river", None, ""]
    labels = spark.createDataFrame([(i + 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(documents(texts), labels).collect()}
    assert all(found[i + 1] == (i % 4 == 0) for i in range(200))
    assert [found[i] for i in (202, 203, 204, 205, 206)] == [1, 1, 0, 0, 0]
    assert toxicity.remove_toxic(documents(texts), labels).count() == sum(not p for p in found.values())


# The insult and its disguises are made up for the test.
def test_disguises_among_long_words_and_within_runs(spark, documents):
    pick = random.Random(4)
    plain = [" ".join(pick.choice(["garden", "river", "a", "you", "summer", "class", "letter"]) for _ in range(20)) for _ in range(200)]
    texts = [t + (" idlot" if i % 4 == 0 else "") for i, t in enumerate(plain)]
    toxic = ["a i d l o t", "i d l o t.", "(i d l o t)", "y o u i d l o t !", "1d107", "i d l o t " + "x" * 300, "idl" + "o" * 60 + "t"]
    harmless = ["c l a s s", "1 0 7 1 0 7", "10107", "12:30", "g a r d e n.", "$1,107"]
    labels = spark.createDataFrame([(i + 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(documents(texts + toxic + harmless), labels).collect()}
    assert [t for i, t in enumerate(toxic, 201) if not found[i]] == []
    assert [t for i, t in enumerate(harmless, 208) if found[i]] == []


def test_letter_trigrams_count_every_document(documents):
    counts = toxicity.letter_trigrams(toxicity.word_counts(documents(["river a"] * 2500 + ["zebu"])))
    assert (counts["riv"], counts["zeb"]) == (2500, 1)


def test_license_places_and_suppression(documents):
    texts = ["Licensed under CC BY-NC 4.0. CC by!", "GNU General Public License, version 3", "All rights\nreserved", None, "mit licht",
             "Released under the MIT License."]
    found = [r for r in license_rules.scan_licenses(documents(texts)).orderBy("doc_id").collect()]
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in found] == [
        (9, 2, 2, 7, "cc-by"), (6, 1, 1, 1, "gpl"), (3, 1, 0, 0, "reserved"), (0, 0, None, None, ""), (2, 0, None, None, ""), (5, 0, None, None, "")]
    assert "cc-by-nc" in found[0]["labels"] and found[1]["labels"] == "gpl,gpl-3.0" and found[5]["labels"] == "mit"


LICENSE_NAMES = {
    "afl-3.0": ["Academic Free License v3.0"], "agpl-3.0": ["GNU Affero General Public License"], "apache-1.1": ["Apache License, Version 1.1"],
    "apache-2.0": ["Apache License, Version 2.0"], "artistic-2.0": ["Artistic License 2.0"],
    "bsd-2-clause": ["Simplified BSD License", "FreeBSD license", "2-clause license", "two-clause licence"], "bsd-3-clause": ["BSD 3-Clause License"],
    "bsl-1.0": ["Boost Software License 1.0"], "busl-1.1": ["Business Source License 1.1"],
    "cc-by-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"], "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "cc-by-nc-nd": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"],
    "cc-by-nc-sa": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"],
    "cc-by-nd": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivs 3.0"], "cc-by-sa": ["CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "cc0-1.0": ["CC0 1.0 Universal"], "cddl-1.0": ["Common Development and Distribution License"], "cecill-2.1": ["CeCILL Free Software License Agreement"],
    "cpl-1.0": ["Common Public License"], "ecl-2.0": ["Educational Community License 2.0"], "epl-2.0": ["Eclipse Public License 2.0"],
    "eupl-1.2": ["European Union Public Licence 1.2"], "gfdl-1.3": ["GNU Free Documentation License"], "gpl-2.0": ["GNU General Public License v2"],
    "gpl-3.0": ["GNU General Public License version 3 or later"], "isc": ["ISC License"], "lgpl-2.1": ["GNU Lesser General Public License 2.1"],
    "lgpl-3.0": ["GNU Lesser General Public License v3"], "lppl-1.3c": ["LaTeX Project Public License"], "mit": ["MIT License", "Expat license"],
    "mpl-1.1": ["Mozilla Public License version 1.1"], "mpl-2.0": ["Mozilla Public License 2.0"], "ms-pl": ["Microsoft Public License"],
    "ms-rl": ["Microsoft Reciprocal License"], "ncsa": ["NCSA Open Source License"], "odbl-1.0": ["Open Database License"],
    "odc-by-1.0": ["Open Data Commons Attribution License"], "ofl-1.1": ["SIL Open Font License 1.1"], "openssl": ["OpenSSL License"],
    "osl-3.0": ["Open Software License 3.0"], "php-3.01": ["PHP License"], "postgresql": ["PostgreSQL License"], "psf-2.0": ["Python Software Foundation License"],
    "ruby": ["Ruby License"], "unlicense": ["Unlicense"], "upl-1.0": ["Universal Permissive License"], "vim": ["Vim License"], "w3c": ["W3C Software Notice and License"],
    "wtfpl": ["WTFPL"], "zlib": ["zlib License"], "zpl-2.1": ["Zope Public License"],
}
SPDX_NAMES = """0BSD AFL-3.0 AGPL-3.0-only Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 BUSL-1.1 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0
CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CECILL-2.1 CPL-1.0 ECL-2.0 EPL-2.0 EUPL-1.2 GFDL-1.3-or-later GPL-2.0-only GPL-3.0-or-later ISC
LGPL-2.1-only LGPL-3.0-only LPPL-1.3c MIT MPL-1.1 MPL-2.0 MS-PL MS-RL NCSA ODbL-1.0 ODC-By-1.0 OFL-1.1 OpenSSL OSL-3.0 PHP-3.01 PostgreSQL PSF-2.0 Ruby
Unlicense UPL-1.0 Vim W3C WTFPL Zlib ZPL-2.1""".split()


def test_every_license_rule_finds_its_text(documents):
    forms = ("{}", "It is licensed under the {}.", "Released under the terms of the {}!", "See the {} for more details")
    cases = [(label, form.format(name)) for label, names in LICENSE_NAMES.items() for name in names for form in forms]
    cases += [(label, f"// SPDX-License-Identifier: {name}\nint x;") for (label, _), name in zip(license_rules.SPDX, SPDX_NAMES, strict=True)]
    cases += [("copyright", "Copyright (c) 2020"), ("proprietary", "Confidential and proprietary"), ("public-domain", "in the public domain"),
              ("no-redistribution", "may not be reproduced without permission"), ("gpl", "general public license"), ("reserved", "all rights reserved"),
              ("cc-by", "cc by"), ("apache-2.0,mit", "SPDX-License-Identifier: (MIT OR Apache-2.0)"),
              ("gpl-2.0", "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0")]
    found = license_rules.scan_licenses(documents([text for _, text in cases])).orderBy("doc_id").collect()
    missed = [(case, r["labels"]) for case, r in zip(cases, found) if not {*case[0].split(",")} <= {*r["labels"].split(",")}]
    assert not missed
    words = [f" {' '.join(re.findall('[a-z0-9]+', text.lower()))} " for _, text in cases]
    assert not [r for r in license_rules.license_rules() if not any(re.search(f"(?<= )(?:{r.pattern})(?= )", w) for w in words)]


def test_aliases_share_a_verdict(spark):
    pages = [(1, "http://b.info/1", '<link rel="canonical" href="https://a.net/x">'), (2, "https://www.A.net/x?utm_source=f", ""),
             (3, None, None), (4, "no scheme", ""), (5, "http://c.info", '<meta http-equiv="refresh" content="0; url=http://b.info/1/">'),
             (6, "https://m.example.net/en/1#top", None), (7, "http://example.net", None), (8, "http://x.org/fr/?a", "")]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == [
        ("b.info", "/1", None, "block"), ("www.a.net", "/x", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("c.info", "", None, "block"), ("m.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "", None, "allow"),
        ("x.org", "/fr/", "org/fr/", "allow")]
