"""Licences named or quoted in texts, recognised by their sentences.

Sentences are normalised and mapped to identifiers of known licence sentences.  Rules
then read the sequence of identifiers: the first rule that fits names the licence.
Everything runs in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# GNU licences: identifier, name, pattern of the title, and versions.  Those that mention others in their texts come first.
GNU = [("agpl", "AGPL", r"affero general public license", ("3.0",)),
       ("lgpl", "LGPL", r"(lesser|library) general public license", ("3.0", "2.1", "2.0")),
       ("gpl", "GPL", r"(?<!affero |lesser |library )general public license", ("3.0", "2.0"))]


def _gnu_sentences() -> list[tuple[str, str]]:
    """Patterns for each title alone, with a version, and with that version or a later one."""
    found = []
    for key, _, title, versions in GNU:
        for version in versions:
            number = version.replace(".0", "( 0)?(?! [0-9] )").replace(".", " ")
            # The version belongs to the title before it, so no other title lies between them.
            named = rf"{title}((?!public license).){{0,200}}?\b(version |v){number}\b( of the license)?"
            # The GPL's own text speaks of "version 3 of" the AGPL, so that form does not name the AGPL.
            if key != "agpl":
                named = rf"({named}|\b(version |v){number} of the (gnu )?{title})"
            # The short form, as in "GPL-3.0-or-later" or "GPLv3".
            named = rf"({named}|\b{key} ?(version |v ?)?{number}\b)"
            mark = key + version.replace(".", "")
            found.append((f"{mark}later", rf"{named} (or|and)( at your option)?( any)? (later|newer)"))
            found.append((mark, named))
        found.append((key, title))
    return found


GNU_SENTENCES = _gnu_sentences()
GNU_RULES = [(f"{name}-{version}{ending}", rf"\b{key}{version.replace('.', '')}{ending and 'later'} ")
             for key, name, _, versions in GNU for version in versions for ending in ("-or-later", "")]
GNU_RULES += [(name, rf"^(?!.*\b{key}[0-9]).*\b{key} ") for key, name, _, _ in GNU]
# Identifier of a known sentence, and a pattern for its normalised form.
SENTENCES = [
    ("apache2", r"\bapache (software )?license (version |v ?)?2( 0)?\b|\bapache 2 0\b"),
    ("apache2copy", r"you may obtain a copy of the license at .*apache org licenses license 2 0"),
    ("asis", r"(software|work|program) is (provided|distributed) .*as is"),
    ("nowarranty", r"without (any )?warrant(y|ies)"),
    *GNU_SENTENCES,
    ("mit", r"(under|subject to) (the )?(terms of the )?(mit|expat) license|^(the )?(mit|expat) license( mit)?\b(?! (is|was|has|does|can))|identifier mit\b"),
    ("mitgrant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mitnotice", r"above copyright notice and this permission notice shall be included"),
    ("isc", r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee|^(the )?isc license\b|identifier isc\b"),
    ("unlicense", r"free and unencumbered software released into the public domain|^the unlicense\b|identifier unlicense\b"),
    ("bsd3", r"\bbsd 3 clause\b|\b(3 clause|new|modified|revised) bsd license"),
    ("bsd2", r"\bbsd 2 clause\b|\b(2 clause|simplified) bsd license"),
    ("bsdgrant", r"redistribution and use in source and binary forms"),
    ("bsdsource", r"redistributions of source code must retain"),
    ("bsdbinary", r"redistributions in binary form must reproduce"),
    ("bsdname", r"neither the name .* may be used to endorse or promote"),
    ("mpl2", r"mozilla public license.*(version |v )?2 0|identifier mpl 2 0"),
    ("ccbyncsa", r"cc by nc sa|attribution noncommercial sharealike"), ("ccbyncnd", r"cc by nc nd|attribution noncommercial noderiv"),
    ("ccbync", r"cc by nc(?! sa| nd)|attribution noncommercial(?! sharealike| noderiv)"),
    ("ccbysa", r"cc by sa|attribution sharealike"), ("ccbynd", r"cc by nd|attribution noderivat"),
    ("ccby", r"cc by(?! nc| sa| nd)|creative commons attribution(?! noncommercial| sharealike| noderiv)"), ("cc0", r"cc0|public domain dedication"),
    ("reserved", r"all rights reserved"), ("copyright", r"^copyright |\bcopyright (c )?[0-9]{4}\b"),
    # A work that is put under a licence; the word alone says nothing about the text.
    ("other", r"\blicen[sc]ed (under|to you)\b|\blicen[sc]e (agreement|identifier|terms)\b|\b(under|subject to|terms of) (\w+ ){0,8}?licen[sc]e\b"),
]
# Licence, and a pattern for the sequence of identifiers, each followed by a blank; in order of precedence.
RULES = [
    *GNU_RULES, ("Apache-2.0", r"\bapache2 |\bapache2copy "),
    ("MPL-2.0", r"\bmpl2 "), ("ISC", r"\bisc "), ("Unlicense", r"\bunlicense "), ("BSD-3-Clause", r"\bbsd3 |\bbsdgrant (\w+ )*?bsdsource (\w+ )*?bsdbinary (\w+ )*?bsdname "),
    ("BSD-2-Clause", r"\bbsd2 |\bbsdgrant (\w+ )*?bsdsource (\w+ )*?bsdbinary "), ("MIT", r"\bmit |\bmitgrant (\w+ )*?mitnotice "),
    ("CC-BY-NC-SA-4.0", r"\bccbyncsa "), ("CC-BY-NC-ND-4.0", r"\bccbyncnd "), ("CC-BY-NC-4.0", r"\bccbync "),
    ("CC-BY-SA-4.0", r"\bccbysa "), ("CC-BY-ND-4.0", r"\bccbynd "), ("CC-BY-4.0", r"\bccby "), ("CC0-1.0", r"\bcc0 "),
    ("all-rights-reserved", r"\breserved "), ("unknown-license", r"\bother "),
]
# A sentence without one of these is no licence sentence, and is dropped before it is normalised.
KEYWORDS = r"(?i)licen[sc]|copyright|permission|warrant|redistribut|\bCC[ -]?(BY|0)|endorse|rights reserved|public domain|\b[AL]?GPL|creative commons|as is"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence of every document: ``doc_id``, ``sentences`` (all identifiers of each sentence, in order), ``licenses`` (all that
    fit, by precedence) and ``license`` (the first, or null).

    Missing and empty texts, and those without a known sentence, have no licence.  Every
    row gives one row; other columns are ignored.
    """
    # Versions such as 2.0 do not end a sentence, nor does a single line break; a line without words does.
    parts = F.filter(F.split("text", r"[.!?]+(?=\s)|\n[^\p{L}\p{N}\n]*\n"), lambda s: s.rlike(KEYWORDS))
    plain = F.transform(parts, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")))
    known = F.transform(plain, lambda s: F.filter(
        F.array(*[F.when(s.rlike(pattern), name) for name, pattern in SENTENCES]), lambda x: x.isNotNull()))
    # "other" stands for sentences that nothing else describes.
    known = F.transform(known, lambda x: F.when(F.size(x) > 1, F.array_remove(x, "other")).otherwise(x))

    # Most texts have no keyword at all; they are not split.
    named = docs.select("doc_id", F.when(F.col("text").rlike(KEYWORDS), F.flatten(known)).alias("sentences"))
    sequence = F.concat(F.array_join("sentences", " "), F.lit(" "))
    fits = F.filter(F.array(*[F.when(sequence.rlike(pattern), name) for name, pattern in RULES]), lambda x: x.isNotNull())
    return (named.withColumn("sentences", F.coalesce("sentences", F.array().cast("array<string>")))
            .withColumn("licenses", fits).withColumn("license", F.get("licenses", F.lit(0))))
