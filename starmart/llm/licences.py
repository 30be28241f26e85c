"""Licence notices in texts, by ordered signature rules.

A rule is a regular expression over the words of a text, with a keyword that must occur
before it is tried, a priority and a confidence. Names and SPDX identifiers of licences are
looked for in several phrasings; standard headers, links and characteristic sentences of
the licence texts have signatures of their own. Where detections overlap, one that lies
within another of higher priority is dropped. Everything happens within a row, in Spark's
own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.plain_words import plain_words
from starmart.llm.tables import texts

# Parts of Creative Commons names as they are written out.
_NC, _SA, _ND = r"non ?commercial", r"share ?alike", r"no ?deriv(?:ative|ative work|ative works|atives|s)?"
_CC = r"creative commons (?:license )?attribution"
_CC_VERSION = r"(?: (?:version |v )?[1234](?: [05])?)?(?: international| unported| generic)?"
# Keeps the plain GPL apart from the licences whose names end like its own.
_PLAIN_GPL = r"(?<!affero )(?<!lesser )(?<!library )(?:gnu )?general public license"
_LATER = r"(?: only| or later)?"

# Label, keyword, and the licence's name as a regular expression over lower-case words.
NAMES = [
    ("afl-3", "academic free", r"academic free license(?: version| v)?(?: v?3(?: 0)?)?"),
    ("agpl-3", "affero", r"(?:gnu )?affero general public license(?: version| v)?(?: v?3(?: 0)?)?"),
    ("apache-1", "apache", r"apache (?:software )?license(?: version| v)? v?1(?: [01])?"),
    ("apache-2", "apache", r"apache (?:software )?license(?: version| v)? v?2(?: 0)?"),
    ("artistic-2", "artistic", r"artistic license(?! 1)(?: 2(?: 0)?)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|2 clause bsd|bsd 2 clause)"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|3 clause bsd|bsd 3 clause)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|4 clause bsd|bsd 4 clause)"),
    ("bsl-1", "boost", r"boost software license(?: version)?(?: 1(?: 0)?)?"),
    ("busl-1", "business source", r"business source license(?: version)?(?: 1(?: 1)?)?"),
    ("cc-by", "attribution", rf"{_CC}(?! (?:{_NC}|{_SA}|{_ND}) ){_CC_VERSION}"),
    ("cc-by-nc", "commercial", rf"{_CC} {_NC}(?! (?:{_SA}|{_ND}) ){_CC_VERSION}"),
    ("cc-by-nc-nd", "commercial", rf"{_CC} {_NC} {_ND}{_CC_VERSION}"),
    ("cc-by-nc-sa", "commercial", rf"{_CC} {_NC} {_SA}{_CC_VERSION}"),
    ("cc-by-nd", "attribution no", rf"{_CC} {_ND}{_CC_VERSION}"),
    ("cc-by-sa", "attribution share", rf"{_CC} {_SA}{_CC_VERSION}"),
    ("cc0", "creative commons", r"creative commons (?:public domain dedication|zero)(?: v?1 0)?(?: universal)?"),
    ("cddl-1", "common development", r"common development and distribution license(?: version)?(?: 1(?: [01])?)?"),
    ("cecill-2", "cecill", r"cecill(?! [bc] )(?: license)?(?: 2(?: [01])?)?"),
    ("cpl-1", "common public", r"common public license(?: version)?(?: 1(?: 0)?)?"),
    ("epl-1", "eclipse", r"eclipse public license(?: version| v)?(?: v?1(?: 0)?)"),
    ("epl-2", "eclipse", r"eclipse public license(?! (?:version |v )?v?1 )(?: version| v)?(?: v?2(?: 0)?)?"),
    ("eupl-1", "european union", r"european union public licen[cs]e(?: version| v)?(?: v?1(?: [012])?)?"),
    ("gfdl-1", "free documentation", r"(?:gnu )?free documentation license(?: version)?(?: 1(?: [123])?)?"),
    ("gpl-2", "general public", rf"{_PLAIN_GPL}(?: version| v)? v?2(?: 0)?"),
    ("gpl-3", "general public", rf"{_PLAIN_GPL}(?: version| v)? v?3(?: 0)?"),
    ("isc", "isc", r"isc license"),
    ("lgpl-2", "general public", r"(?:gnu )?(?:lesser|library) general public license(?: version| v)? v?2(?: [01])?"),
    ("lgpl-3", "lesser general", r"(?:gnu )?lesser general public license(?: version| v)? v?3(?: 0)?"),
    ("mit", "mit license", r"mit license"),
    ("mpl-1", "mozilla", r"mozilla public license(?: version| v)? v?1(?: [01])?"),
    ("mpl-2", "mozilla", r"mozilla public license(?! (?:version |v )?v?1 )(?: version| v)?(?: v?2(?: 0)?)?"),
    ("ms-pl", "microsoft public", r"microsoft public license"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("odbl-1", "open database", r"open database license(?: 1 0)?"),
    ("ofl-1", "open font", r"(?:sil )?open font license(?: version)?(?: 1(?: 1)?)?"),
    ("osl-3", "open software license", r"open software license(?: version| v)?(?: v?3(?: 0)?)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("psf-2", "python software", r"python software foundation license(?: version)?(?: 2)?"),
    ("public-domain", "public domain", r"public domain"),
    ("sspl-1", "server side", r"server side public license(?: version)?(?: v?1)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("upl-1", "universal permissive", r"universal permissive license(?: version| v)?(?: v?1(?: 0)?)?"),
    ("wtfpl", "wtfpl", r"wtfpl(?: version)?(?: 2)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("all-rights-reserved", "rights reserved", r"all rights reserved"),
]
# SPDX identifiers and common short forms that mean a licence wherever they stand.
IDENTIFIERS = [
    ("0bsd", "0bsd", r"0bsd"),
    ("afl-3", "afl", r"afl 3 0"),
    ("agpl-3", "agpl", rf"(?:gnu )?agpl ?v?3(?: 0)?{_LATER}"),
    ("apache-1", "apache 1", r"apache 1 [01](?! \d)"),
    ("apache-2", "apache 2", r"apache 2 0(?! \d)"),
    ("artistic-2", "artistic 2", r"artistic 2 0"),
    ("bsl-1", "bsl 1", r"bsl 1 0"),
    ("busl-1", "busl", r"busl 1 1"),
    ("cc-by", "cc by", r"cc by(?: [1234] [05]| license)"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?! (?:nd|sa) )(?: [1234](?: [05])?)?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1234](?: [05])?)?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1234](?: [05])?)?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1234](?: [05])?)?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1234](?: [05])?)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1", "cddl", r"cddl 1 [01]"),
    ("cecill-b", "cecill b", r"cecill b"),
    ("cecill-c", "cecill c", r"cecill c"),
    ("cpl-1", "cpl 1", r"cpl 1 0"),
    ("epl-1", "epl", r"epl ?v?1 0"),
    ("epl-2", "epl", r"epl ?v?2 0"),
    ("eupl-1", "eupl", r"eupl ?v?1 [012]"),
    ("gfdl-1", "gfdl", rf"(?:gnu )?gfdl ?v?1 [123]{_LATER}"),
    ("gpl-2", "gpl", rf"(?:gnu )?gpl ?v?2(?: 0)?{_LATER}"),
    ("gpl-3", "gpl", rf"(?:gnu )?gpl ?v?3(?: 0)?{_LATER}"),
    ("lgpl-2", "lgpl", rf"(?:gnu )?lgpl ?v?2(?: [01])?{_LATER}"),
    ("lgpl-3", "lgpl", rf"(?:gnu )?lgpl ?v?3(?: 0)?{_LATER}"),
    ("mpl-1", "mpl", r"mpl ?v?1 [01]"),
    ("mpl-2", "mpl", r"mpl ?v?2 0"),
    ("ms-pl", "ms pl", r"ms pl"),
    ("ms-rl", "ms rl", r"ms rl"),
    ("odbl-1", "odbl", r"odbl 1 0"),
    ("ofl-1", "ofl", r"ofl 1 [01]"),
    ("osl-3", "osl", r"osl 3 0"),
    ("psf-2", "psf 2", r"psf 2 0"),
    ("sspl-1", "sspl", r"sspl 1 0"),
    ("upl-1", "upl", r"upl 1 0"),
]
# Identifiers that are common words or names too, so only some phrasings make them a notice.
SHORT_IDENTIFIERS = [
    ("isc", " isc ", r"isc"),
    ("mit", " mit ", r"mit"),
    ("ncsa", " ncsa ", r"ncsa"),
    ("postgresql", " postgresql ", r"postgresql"),
    ("zlib", " zlib ", r"zlib"),
]
# Priority, confidence and wording around a licence's name.
_SPDX = (6, 1.0, r"spdx license identifier (?:(?:[a-z0-9]+ ){{1,9}}?(?:or|and) )?{}")
_CLEAR_PHRASINGS = [
    _SPDX,
    (5, 0.95, r"licensed under (?:the terms of )?(?:the )?{}"),
    (5, 0.95, r"(?:released|distributed|published|available|provided) under (?:the terms of )?(?:the )?{}"),
]
PHRASINGS = [
    *_CLEAR_PHRASINGS,
    (4, 0.9, r"(?:subject to|governed by|covered by) (?:the terms of )?(?:the )?{}"),
    (3, 0.8, r"under (?:the )?{}"),
    (1, 0.6, r"{}"),
]
SHORT_PHRASINGS = [*_CLEAR_PHRASINGS, (2, 0.7, r"licen[cs]e {}")]

_PUBLISHED = r"as published by the free software foundation (?:inc )?(?:either )?version"
_BSD = r"redistribution and use in source and binary forms"
_UP_TO = r"[\s\S]{0,2500}?"
_NO_NAMES = r"(?:neither the name|names? of the author may not|may not be used to endorse)"
# Label, keyword and wording of standard headers and links.
HEADERS = [
    ("agpl-3", "affero", rf"(?:gnu )?affero general public license {_PUBLISHED} 3(?: of the license)?"),
    ("gpl-2", "general public", rf"{_PLAIN_GPL} {_PUBLISHED} 2(?: of the license)?"),
    ("gpl-3", "general public", rf"{_PLAIN_GPL} {_PUBLISHED} 3(?: of the license)?"),
    ("lgpl-2", "general public",
     rf"(?:gnu )?(?:lesser|library) general public license {_PUBLISHED} 2(?: [01])?(?: of the license)?"),
    ("lgpl-3", "lesser general", rf"(?:gnu )?lesser general public license {_PUBLISHED} 3(?: of the license)?"),
    ("mpl-2", "copy of the mpl", r"if a copy of the mpl was not distributed with this file"),
    ("apache-2", "apache org", r"apache org licenses license 2 0"),
    ("mit", "opensource org", r"opensource org licenses? mit(?: license)?"),
    ("isc", "opensource org", r"opensource org licenses? isc(?: license)?"),
    ("zlib", "opensource org", r"opensource org licenses? zlib(?: license)?"),
    ("bsl-1", "boost org", r"boost org license 1 0"),
    ("mpl-2", "mozilla org", r"mozilla org mpl 2 0"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by [1234] [05]"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc [1234] [05]"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd [1234] [05]"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa [1234] [05]"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd [1234] [05]"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa [1234] [05]"),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
]
# Priority, label, keyword and words of sentences by which a licence's text is known. The BSD
# texts start alike, so the longer ones are signatures of higher priority over the shorter.
SENTENCES = [
    (7, "0bsd", "with or without fee",
     r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     r"granted(?! provided)"),
    (7, "agpl-3", "affero", r"the gnu affero general public license is a free copyleft license"),
    (9, "apache-1", "apache software foundation",
     rf"{_BSD} {_UP_TO}includes software developed by the apache software foundation"),
    (7, "apache-2", "each contributor hereby grants",
     r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    (7, "artistic-2", "given free software package",
     r"this license establishes the terms under which a given free software package may be copied"),
    (7, "bsd-2-clause", "source and binary forms", _BSD),
    (8, "bsd-3-clause", "source and binary forms",
     rf"{_BSD} {_UP_TO}{_NO_NAMES}"),
    (9, "bsd-4-clause", "all advertising materials", rf"{_BSD} {_UP_TO}all advertising materials mentioning features"
     rf"(?: {_UP_TO}{_NO_NAMES})?"),
    (7, "bsl-1", "person or organization obtaining",
     r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    (7, "cc0", "neighboring rights", r"waived all copyright and related or neighboring rights"),
    (7, "gfdl-1", "free documentation",
     r"copy distribute and or modify this document under the terms of the gnu free documentation license"),
    (7, "gpl-2", "take away your freedom",
     r"the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu "
     r"general public license"),
    (7, "gpl-3", "free copyleft license", r"the gnu general public license is a free copyleft license"),
    (7, "isc", "with or without fee",
     r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby "
     r"granted provided that"),
    (7, "lgpl-2", "first released version of the lesser", r"this is the first released version of the lesser gpl"),
    (7, "lgpl-3", "lesser general",
     r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    (7, "mit", "hereby granted free of charge",
     r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     r"documentation files(?! the software to deal with)"),
    (7, "ms-rl", "reciprocal grants", r"reciprocal grants for any file you distribute that contains code from the software"),
    (7, "ncsa", "to deal with the software",
     r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     r"documentation files the software to deal with the software"),
    (7, "odbl-1", "odbl", r"the open database license odbl is a license agreement intended to allow users to freely share"),
    (7, "ofl-1", "open font", r"the goals of the open font license ofl are to stimulate worldwide development"),
    (7, "postgresql", "without a written agreement",
     r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and "
     r"without a written agreement is hereby granted"),
    (7, "psf-2", "psf hereby grants", r"psf hereby grants licensee a nonexclusive royalty free world wide license"),
    (7, "unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    (7, "wtfpl", "you want to public license", r"do what the fuck you want to public license"),
    (7, "zlib", "held liable",
     r"this software is provided as is without any express or implied warranty in no event will the authors? be held liable"),
]
# Phrases whose places are counted, and their labels.
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]
_PHRASE_SCORE = 0.8
# Priorities of rules run from 1 to this.
HIGHEST_PRIORITY = 9


def rules() -> list[tuple[str, str, str, int, float]]:
    """Label, keyword, expression, priority and confidence of every rule, in order."""
    named = [(label, keyword, phrasing.format(f"(?:{name})"), priority, confidence)
             for phrasings, licences in ((PHRASINGS, NAMES + IDENTIFIERS), (SHORT_PHRASINGS, SHORT_IDENTIFIERS))
             for priority, confidence, phrasing in phrasings for label, keyword, name in licences]
    headers = [(label, keyword, wording, 6, 0.95) for label, keyword, wording in HEADERS]
    sentences = [(label, keyword, wording, priority, 0.95) for priority, label, keyword, wording in SENTENCES]
    return [(label, keyword, f" (?:{wording})(?= )", priority, confidence)
            for label, keyword, wording, priority, confidence in named + headers + sentences]


def _n_words(spaced: Column) -> Column:
    """Words of a string in which each word follows one space."""
    return F.length(spaced) - F.length(F.replace(spaced, F.lit(" ")))


def _places(words: Column, expression: Column) -> Column:
    """First word and number of words of each match of ``expression`` in ``words``."""
    between, matches = F.split(words, expression, -1), F.regexp_extract_all(words, expression, F.lit(0))
    steps = F.arrays_zip(F.transform(between, _n_words).alias("gap"), F.transform(matches, _n_words).alias("size"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,size:int>>").alias("found"))
    walked = F.aggregate(steps, start, lambda done, step: F.struct(
        (done["at"] + step["gap"] + F.coalesce(step["size"], F.lit(0))).alias("at"),
        F.when(step["size"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(F.struct(
            (done["at"] + step["gap"]).alias("start"), step["size"].alias("size"))))).alias("found")))
    return walked["found"]


def _by_keyword(rows: list[tuple[str, str, str, int, float]]) -> Column:
    """The rules as an array of keywords, each with its rules, so that a keyword is looked up once."""
    names = ("label", "expression", "priority", "confidence")
    groups: dict[str, list[Column]] = {}
    for label, keyword, *rest in rows:
        rule = F.struct(*[F.lit(v).alias(n) for n, v in zip(names, (label, *rest), strict=True)])
        groups.setdefault(keyword, []).append(rule)
    return F.array(*[F.struct(F.lit(k).alias("keyword"), F.array(*v).alias("rules")) for k, v in groups.items()])


def uncovered(detections: Column) -> Column:
    """Labels and highest confidence of the detections that do not lie within one of higher priority.

    One pass in order of their starts, longer and more important ones first, meets whatever
    covers a detection before the detection itself. So it is enough to know how far those of
    each priority have reached.
    """
    in_order = F.array_sort(F.transform(detections, lambda one: F.struct(
        one["start"].alias("start"), (-one["stop"]).alias("back"), (-one["priority"]).alias("rank"),
        one["label"].alias("label"), one["confidence"].alias("confidence"))))
    start = F.struct(F.array_repeat(F.lit(-1), HIGHEST_PRIORITY).alias("reached"),
                     F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def step(done: Column, one: Column) -> Column:
        stop, priority = -one["back"], -one["rank"]
        covered = F.exists(F.slice(done["reached"], priority + 1, HIGHEST_PRIORITY), lambda reached: reached >= stop)
        return F.when(covered, done).otherwise(F.struct(
            F.transform(done["reached"], lambda reached, k: F.when(k + 1 == priority, F.greatest(reached, stop))
                        .otherwise(reached)).alias("reached"),
            F.array_union(done["labels"], F.array(one["label"])).alias("labels"),
            F.greatest(done["score"], one["confidence"]).alias("score")))

    return F.aggregate(in_order, start, step)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of every whole text, one row per document.

    Words are runs of letters, digits and non-ASCII characters, without regard to case.
    ``n_base`` counts all places of the listed phrases, ``first_word`` and ``last_word``
    are the smallest and largest word they start at, and ``base_labels`` their labels;
    ``labels`` adds those of the rules, and ``score`` is the highest confidence.
    Labels are distinct, sorted and joined by commas. A null or empty text has no words,
    no labels and a score of 0. Repeated rows are scanned each; extra columns are ignored.
    """
    # One space before every word, and one at the end.
    spaced = texts(docs, docs["doc_id"].cast("long").alias("doc_id")).select(
        "doc_id", F.concat(F.lit(" "), plain_words("text"), F.lit(" ")).alias("words"))
    words = F.col("words")

    phrases = _by_keyword([(label, f" {phrase} ", f" {phrase}(?= )", 0, _PHRASE_SCORE) for label, phrase in PHRASES])

    def detected(table: Column) -> Column:
        tried = F.flatten(F.filter(table, lambda group: F.contains(words, group["keyword"]))["rules"])
        return F.flatten(F.transform(tried, lambda rule: F.transform(
            _places(words, rule["expression"]), lambda place: F.struct(
                place["start"].alias("start"), (place["start"] + place["size"]).alias("stop"),
                rule["label"].alias("label"), rule["priority"].alias("priority"),
                rule["confidence"].alias("confidence")))))

    found = spaced.select("doc_id", F.when(words == "  ", 0).otherwise(_n_words(words) - 1).cast("long").alias("n_words"),
                          detected(phrases).alias("base"), detected(_by_keyword(rules())).alias("own"))
    found = found.select("doc_id", "n_words", "base", uncovered(F.col("own")).alias("kept"))

    def labels(*columns: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")

    starts = F.col("base")["start"].cast("array<long>")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("base.label")).alias("base_labels"),
        labels(F.col("base.label"), F.col("kept.labels")).alias("labels"),
        F.greatest(F.array_max("base.confidence"), F.col("kept.score")).alias("score"))
