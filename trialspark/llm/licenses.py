"""Licence notices by ordered signature rules.

Licences are known by SPDX identifiers, by sentences of their own texts and notices, and by
names with the ways in which notices mention them. The patterns are ordered by how sure a
match is, and one runs only where its keyword occurs. Of overlapping matches, one that lies within a match of higher or equal priority is
dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm.corpus import map_texts, read_documents, runs, text_bytes
from trialspark.llm.license_wordings import SENTENCES, SPDX

# Phrases that always count, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Names of licences as patterns over lower-case words joined by one space; the first word is the keyword.
NAMES = {
    "gpl-1.0": ["gnu general public license (version |v )?1", "gpl (version |v )?1", "gplv1"],
    "gpl-2.0": ["gnu general public license (version |v )?2", "gpl (version |v )?2", "gplv2"],
    "gpl-3.0": ["gnu general public license (version |v )?3", "gpl (version |v )?3", "gplv3"],
    "lgpl-2.1": ["gnu lesser general public license (version |v )?2 1", "lgpl (version |v )?2 1", "lgplv2 1"],
    "lgpl-3.0": ["gnu lesser general public license (version |v )?3", "lgpl (version |v )?3", "lgplv3"],
    "agpl-3.0": ["gnu affero general public license( version 3| v3)?", "agpl (version |v )?3", "agplv3"],
    "gfdl": ["gnu free documentation license", "gfdl"],
    "apache-1.1": ["apache (software )?license (version )?1 1"],
    "apache-2.0": ["apache (software )?license (version )?2 0", "apache 2 0", "apache license v2"],
    "mit": ["mit license", "expat license", "mit x11 license"],
    "bsd-2-clause": ["bsd 2 clause", "simplified bsd license", "freebsd license"],
    "bsd-3-clause": ["bsd 3 clause", "new bsd license", "modified bsd license", "revised bsd license"],
    "bsd-4-clause": ["bsd 4 clause", "original bsd license"],
    "isc": ["isc license"],
    "zlib": ["zlib license", "zlib libpng license"],
    "mpl-1.1": ["mozilla public license (version |v )?1 1", "mpl 1 1"],
    "mpl-2.0": ["mozilla public license (version |v )?2 0", "mpl 2 0"],
    "epl-1.0": ["eclipse public license( version| v)? 1 0", "epl 1 0"],
    "epl-2.0": ["eclipse public license( version| v)? 2 0", "epl 2 0"],
    "cddl-1.0": ["common development and distribution license", "cddl"],
    "eupl": ["european union public licence", "eupl"],
    "artistic-2.0": ["artistic license( 2 0)?"],
    "bsl-1.0": ["boost software license"],
    "unlicense": ["unlicense"],
    "wtfpl": ["wtfpl"],
    "ofl-1.1": ["sil open font license", "ofl 1 1"],
    "odbl": ["open database license", "odbl"],
    "psf": ["python software foundation license", "psf license"],
    "php": ["php license"],
    "postgresql": ["postgresql license"],
    "openssl": ["openssl license"],
    "cc0": ["cc0", "creative commons zero", "creative commons cc0"],
    "cc-by-nc-nd": ["cc by nc nd", "creative commons attribution non ?commercial no ?deriv(ative)?s"],
    "cc-by-nc-sa": ["cc by nc sa", "creative commons attribution non ?commercial share ?alike"],
    "cc-by-nc": ["cc by nc", "creative commons attribution non ?commercial"],
    "cc-by-nd": ["cc by nd", "creative commons attribution no ?deriv(ative)?s"],
    "cc-by-sa": ["cc by sa", "creative commons attribution share ?alike"],
    "cc-by": ["cc by( [1-4] 0)?", "creative commons attribution"],
    "public-domain": ["public domain"],
}
# How a notice mentions a licence, surest first, with the score of a match. {} is the name.
MENTIONS = {
    "spdx license identifier {}": 1.0,
    "(is |are |be )?(licensed|released|distributed|published|available) under (the )?(terms of )?(the )?{}": 0.95,
    "(subject to|governed by|in accordance with) (the )?(terms of )?(the )?{}": 0.9,
    "(license|licence|licensed) {}": 0.8,
    "{}": 0.6,
}
GENERIC = {"all-rights-reserved": ("all rights reserved", 0.5), "proprietary": ("proprietary and confidential", 0.5)}

INSIDE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
BETWEEN = re.compile(rb"[^0-9a-z\x80-\xff]+")
# Words before an identifier, as in source files and package descriptions.
DECLARING = {"license", "licence", "licenses"}
KEYWORDS = sorted({re.match("[a-z0-9]+", n)[0] for names in [*NAMES.values(), PHRASES] for n in names} | {re.match("[a-z0-9]+", g[0])[0] for g in GENERIC.values()}
                  | {keyword for _, _, keyword, _ in SENTENCES} | DECLARING)
ANY_KEYWORD = re.compile(rb"(?<![0-9a-z\x80-\xff])(?:" + "|".join(KEYWORDS).encode() + rb")(?![0-9a-z\x80-\xff])")


@dataclass(frozen=True)
class Rule:
    """One signature: what it means, the word that must occur, its pattern and its score."""

    label: str
    keyword: bytes
    pattern: re.Pattern
    score: float


def _rule(label: str, name: str, mention: str, score: float, keyword: str | None = None) -> Rule:
    whole = "(?<![^ ])" + mention.replace("{}", f"(?:{name})") + "(?![^ ])"
    return Rule(label, (keyword or re.match("[a-z0-9]+", name)[0]).encode(), re.compile(whole.encode()), score)


RULES = [_rule(label, name, mention, score) for mention, score in MENTIONS.items() for label, names in NAMES.items() for name in names]
RULES += [_rule(label, phrase, "{}", score) for label, (phrase, score) in GENERIC.items()]
RULES += [_rule(label, sentence, "{}", score, keyword) for score, label, keyword, sentence in SENTENCES]
RULES.sort(key=lambda rule: -rule.score)
IDENTIFIERS = {BETWEEN.sub(b" ", name.lower().encode()): label for name, label in SPDX.items()}
_ANY = b"(?:" + b"|".join(sorted(IDENTIFIERS, key=len, reverse=True)) + b")(?![^ ])"
IDENTIFIER = re.compile(b"(?<![^ ])" + _ANY)
# One identifier or several, joined by operators or only listed; an exception may follow each.
DECLARED = re.compile(b"(?<![^ ])(spdx license identifier|licen[cs]es?) (" + _ANY + b"(?:(?: with(?: [a-z0-9]+){1,6}?)?(?: or| and)? " + _ANY + b")*)")
FIXED = {label: re.compile(f"(?<![^ ]){phrase}(?![^ ])".encode()) for phrase, label in PHRASES.items()}


def declared(words: bytes) -> list[tuple[int, int, str, float]]:
    """Start, end, label and score of each licence that is named by its identifier."""
    found = []
    for match in DECLARED.finditer(words):
        names = list(IDENTIFIER.finditer(words, match.start(2), match.end(2)))
        score = 1.0 if match[1].startswith(b"spdx") else 0.9
        found += [(name.start() if i else match.start(), name.end(), IDENTIFIERS[name[0]], score) for i, name in enumerate(names)]
    return found


def matches(words: bytes, present: set[bytes]) -> Iterator[list[tuple[int, int, str, float]]]:
    """What each pattern finds, surest first."""
    if not present.isdisjoint(word.encode() for word in DECLARING):
        yield declared(words)
    for rule in RULES:
        if rule.keyword in present:
            yield [(*m.span(), rule.label, rule.score) for m in rule.pattern.finditer(words)]


def detect(words: bytes, present: set[bytes]) -> list[tuple[int, int, str, float]]:
    """Start, end, label and score of each licence in ``words``, by place; ``present`` are its keywords."""
    kept: list[tuple[int, int, str, float]] = []
    starts: list[int] = []
    reach: list[int] = []  # the furthest end of the matches up to each start
    for found in matches(words, present):
        new = [m for m in found if not (i := bisect_right(starts, m[0])) or reach[i - 1] < m[1]]
        if new:
            kept = sorted(kept + new)
            starts, reach = [k[0] for k in kept], list(accumulate((k[1] for k in kept), max))
    return kept


def scan(text: bytes) -> dict:
    """Licences in a lower-cased UTF-8 text; places are numbers of words from 0."""
    present = set(ANY_KEYWORD.findall(text))
    words = BETWEEN.sub(b" ", text).strip() if present else b""
    phrases = [(m.start(), label) for label, pattern in FIXED.items() for m in pattern.finditer(words)]
    notices = detect(words, present)
    if not phrases and not notices:
        return {"phrases": [], "licenses": []}
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    at = lambda place: int(np.searchsorted(spaces, place))
    return {
        "phrases": sorted((at(start), label) for start, label in phrases),
        "licenses": [{"label": label, "first": at(a), "last": at(b), "score": score} for a, b, label, score in notices],
    }


def find_licenses(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``phrases`` (``word``, ``label``) and ``licenses`` (``label``, ``first``, ``last`` word, ``score``).

    Words are runs of ASCII letters, digits and characters beyond ASCII. A null or empty
    text has none.
    """
    phrase_type = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    license_type = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))

    def run(texts: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(texts)
        lower = data.tobytes().lower()
        found = [scan(lower[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        phrases = [[{"word": w, "label": label} for w, label in f["phrases"]] for f in found]
        return [pa.array(runs(data, offsets, INSIDE)[2]), pa.array(phrases, phrase_type), pa.array([f["licenses"] for f in found], license_type)]

    return map_texts(docs, run, "n_words long, phrases array<struct<word: bigint, label: string>>, "
                     "licenses array<struct<label: string, first: bigint, last: bigint, score: double>>", keep)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document, with the score of its surest notice."""
    found = find_licenses(read_documents(spark, folder), ["doc_id"])
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(c, lambda x: x["label"]) for c in columns)))), ",")
    places = F.transform("phrases", lambda p: p["word"])
    scores = F.concat(F.transform("licenses", lambda x: x["score"]), F.when(F.size("phrases") > 0, F.array(F.lit(0.6))).otherwise(F.array().cast("array<double>")))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels("phrases").alias("base_labels"), labels("phrases", "licenses").alias("labels"), F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"))
