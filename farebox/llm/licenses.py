"""Recognise licences from the sentences that state them.

Each sentence of a text that could concern a licence is normalised and mapped
to the identifier of a known licence sentence. The identifiers of a document, in
text order, are then matched against an ordered list of rules, the longest and
most specific first. A matched run is used up, so a sentence of one licence does
not also count for a more general rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.shingles import bound
from farebox.llm.tables import table, texts

#: Only sentences with one of these are looked at: words about licences, and listed names and phrases without them.
HINT = ("(?i:licen[sc]e|copyright|rights reserved|warrant|permission|redistribut|public domain|liable|spdx|\\b[al]?gpl|unencumbered"
        "|any\\s+later\\s+version|is\\s+provided\\W+as\\W+is\\b|in\\s+no\\s+event\\s+shall|creative\\s+commons\\s+attribution"
        "|attribution\\W+(non\\W?commercial|share\\W?alike))|\\bCC\\W+BY\\b|(?<!#)\\bCC0\\b")

#: Marks that begin the lines of a comment; an indented one leaves a blank.
COMMENT = "(?m)^([ \\t]?)[ \\t]*(?:/\\*+|\\*+/?|//+|#+|--+|;+|%+)[ \\t]*"
#: Line breaks within a sentence. An indented line goes on with it if it starts in lower case or the line before is full.
WRAP = "\\n(?=\\S)|\\n[ \\t]+(?=[\\p{Ll}(])|(?<=[^\\n]{40})\\n[ \\t]+(?=\\S)"
#: Ends of sentences, but not "v. 2.0", "License: name" or "; either version 2".
END = ("(?<=[.!?])(?<!\\b[vV]\\.)\\s+|(?<=:)(?<!(?i:licen[sc]e|identifier|under):)\\s+"
       "|(?<=;)\\s+(?!\\s|(?i:either|version|or)\\b)|\\n\\s*")

#: Kinds of statements. Each lists identifiers and what the normalised sentence (lower case, letters and digits)
#: contains; the first that fits counts. A sentence may make one statement of each kind.
SENTENCES = [
    [
        ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy"),
        ("mit-notice", "the above copyright notice and this permission notice shall be included"),
        ("boost-grant", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
        ("bsd-grant", "redistribution and use in source and binary forms"),
        ("bsd-source", "redistributions? of source code must retain"),
        ("bsd-binary", "redistributions? in binary form must reproduce"),
        ("bsd-advert", "advertising materials mentioning features"),
        ("bsd-endorse", "neither the names? of .* may be used to endorse"),
        ("isc-grant", "permission to use copy modify and (or )?distribute this software.* provided that"),
        ("0bsd-grant", "permission to use copy modify and (or )?distribute this software"),
        ("zlib-grant", "permission is granted to anyone to use this software for any purpose"),
        ("unlicense-grant", "free and unencumbered software released into the public domain"),
        ("as-is", "is provided (by the .*)?as is"),
        ("no-liability", "in no event (shall|will)"),
    ],
    [("apache-2", "apache (software )?licen[sc]e (version |v )?2|apache 2")],
    [
        ("agpl-3-text", "gnu affero general public licen[sc]e version 3 19 november 2007"),
        ("lgpl-3-text", "gnu lesser general public licen[sc]e version 3 29 june 2007"),
        ("lgpl-2.1-text", "gnu lesser general public licen[sc]e version 2 1 february 1999"),
        ("lgpl-2-text", "gnu library general public licen[sc]e version 2 june 1991"),
        ("gpl-3-text", "gnu general public licen[sc]e version 3 29 june 2007"),
        ("gpl-2-text", "gnu general public licen[sc]e version 2 june 1991"),
        ("agpl-3", "affero general public licen[sc]e|\\bagpl"),
        ("lgpl-3", "(lesser general public licen[sc]e|\\blgpl)( \\w+){0,12} (version |v)?3|\\blgplv3"),
        ("lgpl-2.1", "(lesser general public licen[sc]e|\\blgpl)( \\w+){0,12} (version |v)?2 1|\\blgplv2"),
        ("lgpl", "(lesser|library) general public licen[sc]e|\\blgpl"),
        ("gpl-3-later", "(general public licen[sc]e|\\bgpl)( \\w+){0,20} (version |v )?3.*(any later version|or later)|gplv3 or later"),
        ("gpl-3", "(general public licen[sc]e|\\bgpl)( \\w+){0,20} (version |v)?3|\\bgpl v? ?3|gplv3"),
        ("gpl-2-later", "(general public licen[sc]e|\\bgpl)( \\w+){0,20} (version |v )?2.*(any later version|or later)|gplv2 or later"),
        ("gpl-2", "(general public licen[sc]e|\\bgpl)( \\w+){0,20} (version |v)?2|\\bgpl v? ?2|gplv2"),
        ("or-later", "any later version"),
    ],
    [("gfdl-text", "^gnu free documentation licen[sc]e version 1 \\d"), ("gfdl", "gnu free documentation licen[sc]e|\\bgfdl\\b")],
    [("mpl-2-text", "^mozilla public licen[sc]e version 2 0$"), ("mpl-1.1-text", "^mozilla public licen[sc]e version 1 1$"),
     ("mpl-1.1", "mozilla public licen[sc]e.* 1 1|\\bmpl (version |v )?1 1"), ("mpl-2", "mozilla public licen[sc]e.* 2|\\bmpl (version |v )?2")],
    [("epl-2-text", "^eclipse public licen[sc]e v 2 0$"), ("epl-2", "eclipse public licen[sc]e.* 2|\\bepl (version |v )?2"),
     ("epl-1", "eclipse public licen[sc]e|\\bepl (version |v )?1")],
    [
        ("cc-by-nc-sa", "\\bcc by nc sa|attribution non ?commercial share ?alike"),
        ("cc-by-nc-nd", "\\bcc by nc nd|attribution non ?commercial no ?deriv"),
        ("cc-by-nc", "\\bcc by nc|attribution non ?commercial"),
        ("cc-by-nd", "\\bcc by nd|attribution no ?deriv"),
        ("cc-by-sa", "\\bcc by sa|attribution share ?alike"),
        ("cc-by", "\\bcc by\\b|creative commons attribution"),
        ("cc0", "\\bcc0\\b|creative commons zero"),
    ],
    [("mit-name", "\\bmit licen[sc]e|licen[sc]e mit\\b|spdx license identifier mit\\b|under (the )?mit\\b|\\bmit or apache|apache 2 0 or mit")],
    [("bsd-3-name", "\\bbsd 3|(\\b3|three) clause bsd|(new|modified|revised) bsd"), ("bsd-2-name", "\\bbsd 2|(\\b2|two) clause bsd|simplified bsd"),
     ("0bsd-name", "\\b0bsd\\b|zero clause bsd"), ("bsd-name", "\\bbsd( style)? licen[sc]e|spdx license identifier bsd")],
    [("isc-name", "\\bisc licen[sc]e|spdx license identifier isc\\b")],
    [("zlib-name", "\\bzlib (libpng )?licen[sc]e|spdx license identifier zlib")],
    [("unlicense-name", "\\bthe unlicense\\b|spdx license identifier unlicense")],
    [("boost-name", "boost software licen[sc]e|\\bbsl 1")],
    [("wtfpl", "\\bwtfpl\\b|do what the f\\w+ you want to public licen[sc]e")],
    [("artistic-2", "artistic licen[sc]e( version)? 2|spdx license identifier artistic 2")],
    [("ms-pl", "microsoft public licen[sc]e|\\bms pl\\b")],
]
#: What a sentence without any of these may still be.
NOTICES = [("reserved", "all rights reserved"), ("public-domain", "public domain"), ("copyright", "copyright")]
#: A sentence that says what does not apply.
DENIAL = "\\b(not|never|no longer|nor|isn t|aren t|wasn t) (\\w+ )?(licen[sc]ed|released|distributed|available|published|covered) (\\w+ )?(under|by)\\b"
#: The full text of a licence names others; all such statements after its title belong to it.
WHOLE = ("(<[a-z0-9.-]+-text>)(<((a|l)?gpl|gfdl|mpl|epl|cc-|or-later|unknown|copyright|reserved|public-domain|denied|as-is"
         "|no-liability)[^>]*>)*")
#: Rights reserved in the notice above a licence are those that it grants.
OWN_NOTICE = "<reserved>(<copyright>)*(?=<[a-z0-9]+-grant>)"

#: Licence, and the sentences that state it, in order; earlier rules come first.
RULES = [
    ("MIT", ["mit-name", "copyright", "mit-grant", "mit-notice", "as-is", "no-liability"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is", "no-liability"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advert"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant", "as-is"]),
    ("0BSD", ["0bsd-grant", "as-is"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-3.0-or-later", ["gpl-3", "or-later"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("GPL-2.0-or-later", ["gpl-2", "or-later"]),
    ("AGPL-3.0", ["agpl-3-text"]),
    ("AGPL-3.0", ["agpl-3"]),
    ("LGPL-3.0", ["lgpl-3-text"]),
    ("LGPL-3.0", ["lgpl-3"]),
    ("LGPL-2.1", ["lgpl-2.1-text"]),
    ("LGPL-2.1", ["lgpl-2.1"]),
    ("LGPL-2.0", ["lgpl-2-text"]),
    ("LGPL", ["lgpl"]),
    ("GPL-3.0", ["gpl-3-text"]),
    ("GPL-3.0", ["gpl-3"]),
    ("GPL-2.0", ["gpl-2-text"]),
    ("GPL-2.0", ["gpl-2"]),
    ("Apache-2.0", ["apache-2"]),
    ("GFDL", ["gfdl-text"]),
    ("GFDL", ["gfdl"]),
    ("MPL-1.1", ["mpl-1.1-text"]),
    ("MPL-1.1", ["mpl-1.1"]),
    ("MPL-2.0", ["mpl-2-text"]),
    ("MPL-2.0", ["mpl-2"]),
    ("EPL-2.0", ["epl-2-text"]),
    ("EPL-2.0", ["epl-2"]),
    ("EPL-1.0", ["epl-1"]),
    ("CC-BY-NC-SA", ["cc-by-nc-sa"]),
    ("CC-BY-NC-ND", ["cc-by-nc-nd"]),
    ("CC-BY-NC", ["cc-by-nc"]),
    ("CC-BY-ND", ["cc-by-nd"]),
    ("CC-BY-SA", ["cc-by-sa"]),
    ("CC-BY", ["cc-by"]),
    ("CC0", ["cc0"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-name"]),
    ("BSD-3-Clause", ["bsd-3-name"]),
    ("BSD-2-Clause", ["bsd-2-name"]),
    ("0BSD", ["0bsd-name"]),
    ("BSD", ["bsd-name"]),
    ("ISC", ["isc-name"]),
    ("Zlib", ["zlib-name"]),
    ("Unlicense", ["unlicense-name"]),
    ("BSL-1.0", ["boost-name"]),
    ("WTFPL", ["wtfpl"]),
    ("Artistic-2.0", ["artistic-2"]),
    ("MS-PL", ["ms-pl"]),
    ("proprietary", ["reserved"]),
]


def scan_licenses(docs: DataFrame, sentences: list[list[tuple[str, str]]] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """``doc_id``, ``licenses``, ``sentences`` and ``n_unknown`` for every row.

    ``licenses`` lists the licences stated, without repeats, in the order of
    the rules; ``sentences`` the identifiers in text order, ``unknown`` for a
    sentence that mentions a licence but is not in the list, and ``n_unknown``
    how many those are. A sentence may state several licences, or deny one, which
    makes it ``denied``. Work in the public domain has no licence. Texts without such
    sentences, empty and null texts have empty lists.
    """
    split = F.split(F.regexp_replace(F.regexp_replace("text", COMMENT, "$1"), WRAP, " "), END)
    said = F.when(F.col("text").rlike(HINT), F.filter(split, lambda s: s.rlike(HINT))).otherwise(
        F.array().cast("array<string>"))

    def first(sentence, kind):
        known = F.lit(None).cast("string")
        for name, pattern in reversed(kind):
            known = F.when(sentence.rlike(pattern), F.lit(name)).otherwise(known)
        return known

    def identifiers(sentence):
        stated = F.array_compact(F.array(*(first(sentence, kind) for kind in sentences)))
        return F.when(sentence.rlike(DENIAL), F.array(F.lit("denied"))).otherwise(bound(stated, lambda found: F.when(
            F.size(found) > 0, found).otherwise(F.array(F.coalesce(first(sentence, NOTICES), F.lit("unknown"))))))

    # "GPL-2.0+" is short for "GPL-2.0-or-later".
    normal = F.transform(F.col("said"), lambda s: F.btrim(F.regexp_replace(
        F.regexp_replace(F.lower(s), "(?<=\\d)\\+", " or later "), "[^\\p{L}\\p{N}]+", " ")))
    listed = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{x}>" for x in run)).alias("run"))
                       for name, run in rules))
    joined = F.array_join(F.transform(F.col("sentences"), lambda x: F.concat(F.lit("<"), x, F.lit(">"))), "")
    start = F.struct(F.regexp_replace(F.regexp_replace(joined, WHOLE, "$1"), OWN_NOTICE, "").alias("left"),
                     F.array().cast("array<string>").alias("names"))

    def apply(state, rule):
        return F.when(F.contains(state["left"], rule["run"]), F.struct(
            F.replace(state["left"], rule["run"], F.lit("|")).alias("left"),
            F.concat(state["names"], F.array(rule["name"])).alias("names"))).otherwise(state)

    return (texts(docs).select("doc_id", said.alias("said"))
            .select("doc_id", F.flatten(F.transform(normal, identifiers)).alias("sentences"))
            .select("doc_id", F.when(F.size("sentences") > 0, F.array_distinct(
                F.aggregate(listed, start, apply, lambda s: s["names"])))
                .otherwise(F.array().cast("array<string>")).alias("licenses"), "sentences",
                F.size(F.filter("sentences", lambda x: x == "unknown")).alias("n_unknown")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in every text of ``documents``."""
    return scan_licenses(table(spark, tables_dir, "documents"))
