"""Find license notices in texts with ordered signature rules, in DataFrame functions alone.

A text is first reduced to its words, so that line breaks and punctuation inside a notice
do not matter. Only texts that hold a keyword are looked at closer, and only by the rules
of the keywords and license names they hold. Detections inside a detection of equal or higher priority are
dropped: ``GPL`` says nothing new within ``GNU Lesser GPL version 2.1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that are reported wherever their words stand consecutively.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Licenses: label, and a pattern of the words that name it.
LICENSES = [
    ("0bsd", "(?:0bsd|bsd zero clause|zero clause bsd)"),
    ("afl", "academic free(?: license)?(?: v(?:ersion)? ?[123](?: \\d)?)?"),
    ("agpl-3", "(?:gnu )?(?:agpl|affero (?:general public|gpl))(?: license)?(?: v(?:ersion)? ?3| 3)(?: 0)?"),
    ("apache-1", "apache(?: software)?(?: license)?(?: v(?:ersion)?)? ?1(?: [01])?"),
    ("apache-2", "apache(?: software)?(?: license)?(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("apsl", "apple public source"),
    ("artistic-1", "artistic(?: license)? (?:v(?:ersion)? ?)?1(?: 0)?"),
    ("artistic-2", "artistic(?: license)? (?:v(?:ersion)? ?)?2(?: 0)?"),
    ("beerware", "beer ?ware"),
    ("bsd-2", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsl-1", "(?:boost software|bsl)(?: license)?(?: v(?:ersion)?)? 1(?: 0)?"),
    ("busl", "business source(?: license)?(?: 1 1)?"),
    ("cc-by", "(?:cc by|creative commons attribution)(?: [1234] \\d)?"),
    ("cc-by-nc", "(?:cc by nc|creative commons attribution non ?commercial)(?: [1234] \\d)?"),
    ("cc-by-nc-nd", "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works))(?: [1234] \\d)?"),
    ("cc-by-nc-sa", "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1234] \\d)?"),
    ("cc-by-nd", "(?:cc by nd|creative commons attribution no ?deriv(?:s|atives|ative works))(?: [1234] \\d)?"),
    ("cc-by-sa", "(?:cc by sa|creative commons attribution share ?alike)(?: [1234] \\d)?"),
    ("cc0", "(?:cc0|cc zero|creative commons zero)(?: 1 0)?"),
    ("cddl", "(?:cddl|common development and distribution)(?: license)?(?: 1 [01])?"),
    ("cecill", "cecill(?: [abc12](?: [01])?)?"),
    ("cpl", "common public license"),
    ("ecl-2", "educational community(?: license)?(?: version)? 2(?: 0)?"),
    ("elastic-2", "elastic(?: license)?(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("epl-1", "(?:epl|eclipse public)(?: license)?(?: v(?:ersion)?)? ?1(?: 0)?"),
    ("epl-2", "(?:epl|eclipse public)(?: license)?(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("eupl", "(?:eupl|european union public)(?: license| licence)?(?: 1 [012])?"),
    ("gfdl", "(?:gfdl|gnu free documentation)(?: license)?(?: 1 [123])?"),
    ("gpl-1", "(?:gnu )?(?:gpl|general public)(?: license)?(?: v(?:ersion)?)? ?1(?: 0)?"),
    ("gpl-2", "(?:gnu )?(?:gpl|general public)(?: license)?(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("gpl-3", "(?:gnu )?(?:gpl|general public)(?: license)?(?: v(?:ersion)?)? ?3(?: 0)?"),
    ("isc", "(?:isc|internet systems consortium)"),
    ("lgpl-2.1", "(?:gnu )?(?:lgpl|(?:lesser|library) (?:gpl|general public))(?: license)?(?: v(?:ersion)?)? ?2(?: [01])?"),
    ("lgpl-3", "(?:gnu )?(?:lgpl|lesser (?:gpl|general public))(?: license)?(?: v(?:ersion)?)? ?3(?: 0)?"),
    ("lppl", "(?:lppl|latex project public)"),
    ("mit", "(?:mit|expat|x11)"),
    ("mit-0", "mit (?:0|no attribution)"),
    ("mpl-1.1", "(?:mpl|mozilla public)(?: license)?(?: v(?:ersion)?)? ?1(?: [01])?"),
    ("mpl-2", "(?:mpl|mozilla public)(?: license)?(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("ms-pl", "(?:ms pl|microsoft public)"),
    ("ms-rl", "(?:ms rl|microsoft reciprocal)"),
    ("ncsa", "(?:ncsa|university of illinois ncsa)(?: open source)?"),
    ("odbl", "(?:odbl|open database|open data commons open database)"),
    ("odc-by", "(?:odc by|open data commons attribution)"),
    ("ofl", "(?:ofl|sil open font)(?: license)?(?: 1 [01])?"),
    ("openssl", "openssl"),
    ("osl-3", "(?:osl|open software)(?: license)?(?: v(?:ersion)?)? ?3(?: 0)?"),
    ("php", "php(?: license)?(?: 3 01)?"),
    ("postgresql", "postgresql"),
    ("psf", "(?:psf|python software foundation)(?: license)?(?: 2)?"),
    ("ruby", "ruby"),
    ("sspl", "(?:sspl|server side public)"),
    ("unlicense", "unlicense"),
    ("vim", "vim"),
    ("w3c", "w3c(?: software)?(?: notice and)?"),
    ("wtfpl", "(?:wtfpl|do what the fuck you want to public)"),
    ("zlib", "(?:zlib|zlib libpng)"),
    ("zpl", "(?:zpl|zope public)"),
]

#: Ways to state a license: name, keyword that every text with a match holds, priority, pattern around the license's words.
NOTICES = [
    ("tag", "spdx", 4, "spdx license identifier {}(?: only| or later)?"),
    ("grant", "licensed", 3, "(?:dual |re|sub)?licensed (?:to \\S+ )?(?:under|with|by) (?:the )?(?:terms of )?(?:the )?{}(?: public)?(?: licen[sc]e)?"),
    ("terms", "terms", 3, "(?:under|subject to|by) (?:the )?terms (?:and conditions )?of (?:the )?{}(?: public)?(?: licen[sc]e)?"),
    ("release", " under ", 3, "(?:released|distributed|published|available) under (?:the |an? )?{}(?: licen[sc]e)?"),
    ("title", "licen", 2, "(?:the )?{} (?:public )?licen[sc]e(?: agreement)?"),
    ("field", "licen", 2, "licen[sc]e (?:is |type |name )?{}"),
]

#: Opening words of license texts and headers, and licenses named without a version.
TEXTS = [
    ("agpl-3", "affero", 2, "gnu affero general public license(?: as published by the free software foundation either)? version 3"),
    ("bsd", "redistribution", 2, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "bsd", 1, "bsd (?:style )?licen[sc]e"),
    ("bsl-1", "granted", 2, "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("gpl", "general public", 1, "gnu general public licen[sc]e"),
    ("gpl", "gpl", 1, "(?:under|licen[sc]e) (?:the )?(?:gnu )?gpl"),
    ("gpl-2", "general public", 2, "gnu general public license(?: as published by the free software foundation either)? version 2"),
    ("gpl-3", "general public", 2, "gnu general public license(?: as published by the free software foundation either)? version 3"),
    ("isc", "permission", 2, "permission to use copy modify and(?: or)? distribute this software for any purpose"),
    ("lgpl", "lesser", 1, "gnu lesser general public licen[sc]e"),
    ("lgpl-2.1", "lesser", 2, "gnu lesser general public license(?: as published by the free software foundation either)? version 2"),
    ("lgpl-3", "lesser", 2, "gnu lesser general public license(?: as published by the free software foundation either)? version 3"),
    ("mit", "granted", 2, "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("unlicense", "unencumbered", 2, "this is free and unencumbered software released into the public domain"),
    ("zlib", "held liable", 2, "in no event will the authors be held liable for any damages arising from the use of this software"),
]

#: Signatures that name no single license.
GENERAL = [
    ("all-rights-reserved", "reserved", 1, "all rights reserved"),
    ("proprietary", "proprietary", 1, "proprietary and confidential"),
    ("public-domain", "domain", 1, "(?:in|into|to) the public domain"),
    ("no-warranty", "warrant", 1, "(?:as is )?without (?:any )?warrant(?:y|ies) of any kind"),
    ("permissive", "granted", 1, "permission is hereby granted free of charge"),
]

def signature_rules() -> list[tuple[str, str, int, str]]:
    """All rules in order: phrases, every notice of every license, license texts, general signatures."""
    stated = [(label, keyword, priority, form.replace("{}", name))
              for _, keyword, priority, form in NOTICES for label, name in LICENSES]
    keyword = {"mit": "license", "apache-2": "license", "cc-by-nc": "cc by nc"}
    return [(label, keyword[label], 5, phrase) for label, phrase in PHRASES] + stated + TEXTS + GENERAL


def count_of(text: Column, part: str) -> Column:
    """How often a one-character ``part`` stands in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))


def detections(words: Column, rule: Column) -> Column:
    """All places of a rule in `` word word word ``, as first and last word counted from 0."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    between = F.split(words, pattern, F.lit(-1))
    start = F.struct(F.lit(0).alias("spaces"), F.array().cast("array<struct<first:int,last:int>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        first = state["spaces"] + count_of(part["0"], " ")
        last = first + count_of(part["1"], " ")
        span = F.struct((first - 1).alias("first"), (last - 1).alias("last"))
        return F.struct(last.alias("spaces"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("0"), found.alias("1")), start, step,
                        lambda state: state["spans"])
    return F.transform(spans, lambda s: F.struct(
        s["first"].alias("first"), s["last"].alias("last"), rule["priority"].alias("priority"), rule["label"].alias("label")))


def outermost(found: Column) -> Column:
    """Detections that lie in no wider one of equal or higher priority, and in no equal one of higher priority."""
    def hidden(d: Column) -> Column:
        return F.exists(found, lambda o: (o["first"] <= d["first"]) & (o["last"] >= d["last"]) & (
            (o["priority"] > d["priority"])
            | ((o["priority"] == d["priority"]) & (o["last"] - o["first"] > d["last"] - d["first"]))))

    return F.filter(found, lambda d: (d["priority"] == 5) | ~hidden(d))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licenses`` to every row, in place of columns of these names.

    ``licenses`` lists the detections of a text as structs of ``first`` and ``last`` word
    (from 0), ``priority`` (5 for the phrases, which are always kept, down to 1) and
    ``label``, in order of place. Null and empty texts have no words and an empty list.
    """
    rules = signature_rules()
    quoted = ", ".join(f"named_struct('label', '{a}', 'keyword', '{b}', 'priority', {c}, 'pattern', r'{d}', 'own', {rule in TEXTS})"
                       for rule in rules for a, b, c, d in [rule])
    keywords = F.array(*(F.lit(k) for k in sorted({r[1] for r in rules})))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_WORD, " "), F.lit(" "))
    words = F.regexp_replace(words, "^ +| +$", " ")
    out = docs.withColumn("_words", words)
    out = out.withColumn("n_words", F.greatest(count_of(F.col("_words"), " ") - 1, F.lit(0)).cast("long"))
    out = out.withColumn("_keys", F.filter(keywords, lambda k: F.contains(F.col("_words"), k)))
    names = F.array(*(F.struct(F.lit(a).alias("label"), F.lit(f" {b} ").alias("pattern")) for a, b in LICENSES))
    named = F.transform(F.filter(names, lambda n: F.rlike("_words", n["pattern"])), lambda n: n["label"])
    # The names are looked for once in a text: as an array's only element, not again for each rule.
    fit = F.transform(F.array(F.struct(F.col("_keys").alias("keys"), named.alias("names"))), lambda has: F.filter(
        F.expr(f"array({quoted})"), lambda r: F.array_contains(has["keys"], r["keyword"]) & (
            r["own"] | ~r["priority"].isin(2, 3, 4) | F.array_contains(has["names"], r["label"]))))[0]
    found = F.flatten(F.transform(fit, lambda r: detections(F.col("_words"), r)))
    out = out.withColumn("_found", F.when(F.size("_keys") > 0, found).otherwise(F.array().cast(
        "array<struct<first:int,last:int,priority:int,label:string>>")))
    return out.withColumn("licenses", F.array_sort(outermost(F.col("_found")))).drop("_words", "_keys", "_found")
