"""License notices: phrase places against a plain word search, and labels of stated notices."""

import random
import re

from pyspark.sql import functions as F

from inkframe.llm.license_scan import LICENSES, PHRASES, scan_licenses, signature_rules


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(k, label) for label, phrase in PHRASES for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrase_places_match_a_word_search(spark):
    pick = random.Random(2)
    parts = ["Under the MIT", "license", "Apache License,\nVersion 2", "2.0", "CC BY-NC", "cc", "by", "nc", "été", "the", "x1", "mit-license", "\x00", "ß€"]
    texts = [None, "", " .. ", "cc by nc", "CC-BY-NC cc by nc cc by nc.", "under the mit license under the mit license"]
    texts += [pick.choice([" ", ", ", "\n"]).join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, licenses string")
    for row in scan_licenses(docs).collect():
        base = sorted((d.first, d.label) for d in row.licenses if d.priority == 5)
        assert (row.n_words, base) == places(row.text), row.text


def test_notices_are_named_and_inner_ones_dropped(spark):
    # Made-up notices in the usual wordings.
    cases = {
        "SPDX-License-Identifier: GPL-2.0-only": {"gpl-2"},
        "Licensed under the GNU Lesser General Public License, version 2.1.": {"lgpl-2.1"},
        "This work is licensed under a": set(),
        "Released under the zlib license. All rights reserved.": {"zlib", "all-rights-reserved"},
        "Licensed under CC BY-NC-SA 4.0": {"cc-by-nc", "cc-by-nc-sa"},
        "the license of the season, by the river": set(),
    }
    docs = spark.createDataFrame([(t,) for t in cases], "text string")
    found = scan_licenses(docs).select("text", F.transform("licenses", lambda d: d["label"]).alias("labels")).collect()
    assert {r.text: set(r.labels) for r in found} == cases


def test_every_wording_of_a_notice_is_found(spark):
    # Made-up notices, at least one for each alternative of each pattern.
    mit = ["SPDX-License-Identifier: MIT", "SPDX-License-Identifier: MIT only", "SPDX-License-Identifier: MIT or later"]
    mit += [f"{start} MIT" for start in (
        "licensed under", "dual licensed under", "relicensed under", "sublicensed under", "licensed to you under", "licensed with", "licensed by",
        "licensed under the", "licensed under terms of the", "under the terms of the", "subject to the terms of", "by the terms of",
        "under terms and conditions of", "released under", "distributed under", "published under", "available under",
        "distributed under the", "published under a", "available under an", "license:", "licence:", "license is", "licence is",
        "license type:", "licence type:", "license name:", "licence name:")]
    mit += [f"{start} MIT {end}" for start in ("licensed under the", "under the terms of the", "available under the") for end in ("license", "licence")]
    mit += ["licensed under the MIT public licence", "under the terms of the MIT public licence"]
    mit += ["MIT license", "the MIT license", "MIT public license", "MIT license agreement"]
    cases = dict.fromkeys(mit, {"mit"}) | {
        "Distributed under the GPL version 2": {"gpl-2"},
        "all rights reserved": {"all-rights-reserved"},
        "proprietary and confidential": {"proprietary"},
        **dict.fromkeys(["in the public domain", "into the public domain", "to the public domain"], {"public-domain"}),
        **dict.fromkeys([f"{start}without {some}{noun} of any kind" for start in ("", "as is, ") for some in ("", "any ")
                         for noun in ("warranty", "warranties")], {"no-warranty"}),
        "permission is hereby granted, free of charge": {"permissive"},
    }
    docs = spark.createDataFrame([(t,) for t in cases], "text string")
    found = scan_licenses(docs).select("text", F.transform("licenses", lambda d: d["label"]).alias("labels")).collect()
    assert {r.text: set(r.labels) for r in found} == cases


def test_there_are_hundreds_of_rules_and_no_label_twice():
    rules = signature_rules()
    assert len(rules) > 300 and len({label for label, *_ in LICENSES}) == len(LICENSES)


def test_plan_has_no_python(spark):
    docs = scan_licenses(spark.createDataFrame([("a",)], "text string"))
    assert "Python" not in docs._jdf.queryExecution().executedPlan().toString()


def test_license_texts_and_headers(spark):
    notices = {
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or any later version.": "gpl-3",
        "under the terms of the GNU General Public License as published by a foundation": "gpl",
        "GNU General Public License Version 3": "gpl-3",
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
        "The MIT Licence": "mit",
        "BSD License": "bsd",
    }
    found = scan_licenses(spark.createDataFrame([(t,) for t in notices], "text string")).collect()
    assert [sorted({d.label for d in r.licenses}) for r in found] == [[label] for label in notices.values()]
