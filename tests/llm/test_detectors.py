"""Languages, personal data, licences and secrets on texts made up for the tests."""

import random
import re

import pytest

from trialspark.llm import languages, license_wordings, licenses, pii, secrets

COLUMNS = "doc_id long, text string, lang string, score string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in texts.items()], COLUMNS)


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    words = {"en": ["the", "house", "with", "them", "other"], "de": ["das", "haus", "nicht", "über", "schön"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang, "x") for i in range(40) for lang in words]
    known = languages.train(spark.createDataFrame(rows, COLUMNS))
    texts = table(spark, {1: "the other house", 2: "das schöne haus nicht", 3: None, 4: "", 5: "12 !"})
    assert {r["doc_id"]: r["lang_pred"] for r in languages.identify(texts, known).collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    nothing = languages.train(spark.createDataFrame([], COLUMNS))
    assert {r["lang_pred"] for r in languages.identify(texts, nothing).collect()} == {"und"}


@pytest.mark.parametrize(("before", "account", "after"), [  # published sample accounts, which belong to nobody
    ("", "AT61 1904 3002 3457 3201", " BIC OPSKATWW"),
    ("to ", "ES91 2100 0418 4502 0005 1332", " BIC: CAIXESBB"),
    ("REF AB12 3456 ", "DE89370400440532013000", " 2024 EUR"),
    ("", "NO93 8601 1117 947", " OSLO"),
])
def test_accounts_end_where_their_country_says(before, account, after):
    assert pii.ibans(before + account + after) == [(len(before), len(before) + len(account))]


@pytest.mark.parametrize(("text", "kinds"), [
    ("write to ann@example.org or 10.0.0.255", ["email", "ip"]),  # made-up addresses and numbers
    ("card 4111 1111 1111 1111, phone +44 20 7946 0958", ["card", "phone"]),
    ("10.0.0.256 and 4111 1111 1111 1112", []),
    ("iban GB82 WEST 1234 5698 7654 32", ["iban"]),
    ("code 123-45-6789", []), ("social security 123-45-6789", ["ssn"]),
    ("@" * 1000 + "9" * 100_000, []),
])
def test_personal_data(text, kinds):
    assert [pii.KINDS[k] for _, k, _, _ in pii.spans(text)] == kinds


def test_masking_keeps_nulls(spark):
    out = pii.mask_personal_data(table(spark, {1: "to ann@example.org.", 2: None, 3: ""}))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: "to [EMAIL].", 2: None, 3: ""}


def test_licences_inside_surer_notices_are_dropped(spark):
    out = licenses.find_licenses(table(spark, {1: "Licensed under the Apache License, Version 2.0.", 2: "A mitten.", 3: None})).collect()
    found = {r["doc_id"]: ([x["label"] for x in r["licenses"]], [tuple(p) for p in r["phrases"]]) for r in out}
    assert found == {1: (["apache-2.0"], [(3, "apache")]), 2: ([], []), 3: ([], [])}


def test_secrets(spark):
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    made_up = lambda: "".join(rng.choices(letters, k=32))  # random strings that open nothing
    samples = [(True, made_up()) for _ in range(300)] + [(False, w) for w in ["customer_order_total", "readNextRecord", "connection-timeout"] * 100]
    ratios = secrets.train_models(spark.createDataFrame(samples, "secret boolean, text string"))
    texts = table(spark, {1: f"é password: hunter22 and {made_up()}", 2: "read customer_order_total_2 now", 3: None, 4: "token=abc:abcdefgh"})
    found = {r["doc_id"]: [(s["kind"], s["start"]) for s in r["secrets"]] for r in secrets.find_secrets(texts, ratios).collect()}
    assert found == {1: [("assign", 2), ("random", 25)], 2: [], 3: [], 4: []}


def test_random_strings_without_digits_are_secrets(spark):
    rng = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    made_up = lambda more="": "".join(rng.choices(letters + more, k=32))  # random strings that open nothing
    samples = [(True, made_up("0123456789")) for _ in range(300)] + [(False, w) for w in ["customer_order_total", "readNextRecord", "connection-timeout"] * 100]
    ratios = secrets.train_models(spark.createDataFrame(samples, "secret boolean, text string"))
    texts = table(spark, {1: f"key {made_up()}", 2: "see customer_order_connection_total"})
    assert {r["doc_id"]: [(s["kind"], s["start"]) for s in r["secrets"]] for r in secrets.find_secrets(texts, ratios).collect()} == {1: [("random", 4)], 2: []}


def test_secrets_in_long_texts(spark):
    # Made-up credentials, in lines that fill several pieces, and one line longer than a piece.
    lines = [f"é filler {i} token = value{i:06d}" for i in range(2000)] + ["x " * 9000 + "password: hunter22"]
    text = "\n".join(lines)
    found = secrets.find_secrets(table(spark, {1: text}), [0.0] * len(secrets.LETTERS) ** 2).first()["secrets"]
    assert [(s["start"], s["end"]) for s in found] == [m.span() for m in re.finditer(r"token = value[0-9]+|password: hunter22", text)]


def test_secrets_in_one_very_long_line(spark):
    # Made-up credentials. Longer lines would take hours if every match were looked for from the start.
    rng = random.Random(3)
    parts = [lambda: "".join(rng.choices("0123456789abcdef", k=30)), lambda: "api_key : " + "v" * rng.randint(4, 9), lambda: "AKIA" + "Q" * 18, lambda: "é word", lambda: "a:b=c"]
    text = " ".join(rng.choice(parts)() for _ in range(60_000))
    found = secrets.find_secrets(table(spark, {1: text}), [0.0] * len(secrets.LETTERS) ** 2).first()["secrets"]
    direct = [(m.start(), m.end(), "assign") for m in re.finditer("api_key : (v+)", text) if len(m[1]) >= 6]
    direct += [(*m.span(), kind) for kind, pattern in (("hex", "[0-9a-f]{24,}"), ("access", "AKIA[A-Z0-9]{16,}")) for m in re.finditer(pattern, text)]
    assert [(s["start"], s["end"], s["kind"]) for s in found] == sorted(direct)


def test_random_strings_are_found_in_texts_without_other_secrets(spark):
    # A made-up random string.
    texts = table(spark, {1: "first_customer_name order_total read_next_record " * 100, 2: "see zR8+kQ2vXw7LmT4bYp9sJd3H"})
    ratios = secrets.train_models(secrets.labelled_strings(texts))
    assert [[s["kind"] for s in r["secrets"]] for r in secrets.find_secrets(texts, ratios).orderBy("doc_id").collect()] == [[], ["random"]]


BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "


@pytest.mark.parametrize(("text", "labels"), [
    ("Permission is hereby granted, free of charge", {"mit"}),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation", {"bsl-1.0"}),
    (BSD, {"bsd"}),
    (BSD + "... Neither the name of the owner nor the names of its contributors may be used to endorse or promote products derived from this software", {"bsd-3-clause"}),
    ("the GNU Lesser General Public License as published by the Free Software Foundation; either\n# version 2.1 of the License", {"lgpl-2.1"}),
    ("GNU Lesser General Public License as published by", {"lgpl"}),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above\n"
     " * copyright notice and this permission notice appear in all copies.", {"isc"}),
    ("SPDX-License-Identifier: MIT", {"mit"}),
    ("SPDX-License-Identifier: MIT-0", {"mit-0"}),
    ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR Apache-2.0\n", {"gpl-2.0", "apache-2.0"}),
    ('"license": "ISC",', {"isc"}),
    ("They had permission to hold a license with conditions.", set()),
])
def test_licences_are_known_by_their_words(text, labels):
    assert {n["label"] for n in licenses.scan(text.lower().encode())["licenses"]} == labels


def test_licence_sentences_contain_their_keyword():
    assert not [sentence for _, _, keyword, sentence in license_wordings.SENTENCES if keyword not in re.findall("[a-z0-9]+", sentence)]


def test_many_licence_notices_in_one_text():
    text = b"filler licensed under the mit license or gpl 2 " * 20_000
    found = licenses.scan(text)
    assert [w for w, _ in found["phrases"]] == [9 * i + 4 for i in range(20_000)]
    assert [(n["label"], n["first"]) for n in found["licenses"][:2]] == [("mit", 1), ("gpl-2.0", 7)]
    assert len(found["licenses"]) == 40_000
