"""Pseudonyms of made-up personal data keep format, validity and links; all else is unchanged."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import functions as F

from tessera.llm import pseudonyms as ps


def luhn(text: str) -> bool:
    digits = [int(c) for c in re.sub("[^0-9]", "", text)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def replaced(spark, texts, key="key"):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    return [r.text for r in ps.with_pseudonyms(docs, key).orderBy("doc_id").collect()]


def test_formats_and_validity(spark):
    values = ["4111 1111 1111 1111", "4111111111111111", "378282246310005", "+1 (830) 555-5433", "830-555-5433",
              "192.168.10.250", "123-45-6789", "1999-12-31", "31.12.1999", "02/29/2004", "+49 30 1234 5678",
              "jo.doe19@mail5.example.com", 'token = "21b4f812088970e66a6345cee33dd6"']
    texts = [f"Äh {v}, then {v}!! end" for v in values]
    got = replaced(spark, texts)
    for value, text, new in zip(values, texts, got):
        assert new != text and value not in new and len(new) == len(text), (value, new)
        assert re.sub("[0-9]", "9", re.sub("[a-z]", "a", new)) == re.sub("[0-9]", "9", re.sub("[a-z]", "a", text))
        first, second = new.removeprefix("Äh ").removesuffix("!! end").split(", then ")
        assert first == second
    part = lambda i: got[i].removeprefix("Äh ").split(",")[0]
    assert all(luhn(part(i)) for i in (0, 1, 2))
    assert all(int(x) < 256 for x in part(5).split("."))
    assert 1900 <= date.fromisoformat(part(7)).year <= 2099
    assert got == replaced(spark, texts) != replaced(spark, texts, "other")


def test_long_secrets_are_replaced_whole(spark):
    secret = "k3Yz" * 100  # made up for the test
    new, = replaced(spark, [f'token = "{secret}" end'])
    assert len(new) == len(secret) + 14 and new.endswith('" end')
    assert not any(new[i:i + 12] in secret for i in range(9, 9 + len(secret) - 12))


def test_secrets_without_quotes_and_of_several_words(spark):
    secrets = ["password = hunter2hunter2", "api_key=AbCdEfGhIj", "password: 'correct horse battery'",
               '{"secret": "two words"}']  # made up for the test
    for text, new in zip(secrets, replaced(spark, secrets)):
        old_words, new_words = re.findall(r"\w+", text)[1:], re.findall(r"\w+", new)[1:]
        assert len(old_words) == len(new_words) and not set(old_words) & set(new_words), new
    prose = ["The password: required for all", "token = x", "no secret here"]
    assert replaced(spark, prose) == prose


def test_cards_keep_their_issuer(spark):
    cards = []  # made up for the test
    for i in range(120):
        body = f"5{i % 5 + 1}{i * 7919:013d}"
        cards.append(next(body + str(d) for d in range(10) if luhn(body + str(d))))
    got = replaced(spark, cards)
    assert all(new[:2] == old[:2] and luhn(new) for old, new in zip(cards, got)) and len(set(got)) == len(cards)


def test_different_slash_dates_stay_different(spark):
    day = F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int"))
    days = spark.range(73049)
    both = days.select(F.date_format(day, "MM/dd/yyyy").alias("text")) \
        .union(days.select(F.date_format(day, "dd/MM/yyyy"))).distinct()
    got = ps.with_pseudonyms(both, "key").agg(
        F.count("*").alias("n"), F.countDistinct("text").alias("different"),
        F.count_if(F.coalesce(F.try_to_timestamp("text", F.lit("MM/dd/yyyy")),
                              F.try_to_timestamp("text", F.lit("dd/MM/yyyy"))).isNull()).alias("invalid")).first()
    assert got.n == got.different and got.n > 73049 and got.invalid == 0


def test_addresses_behind_unbroken_text(spark):
    address = "jo.doe19@mail5.example.com"  # made up for the test
    before = ["", "\u8054\u7cfb\u3002", "\u6f22\u5b57\u304b\u306a" * 40, "Name" + "." * 90, "Name...", "-" * 80, "x" * 90 + " "]
    got = replaced(spark, [b + address for b in before])
    assert {new.removeprefix(b) for b, new in zip(before, got)} == {got[0]} and got[0] != address
    long_name, = replaced(spark, ["ab1" * 40 + "@example.com"])
    assert "ab1ab1" not in long_name


def test_phone_numbers_of_many_countries(spark):
    numbers = ["+33 6 12 34 56 78", "+33 1 23 45 67 89", "+7 495 123-45-67", "+7 (495) 123-45-67", "+358 40 1234567",
               "+44 (0)20 7946 0958", "+44 20 7946 0958", "+18305555433", "+1 830-555-5433"]  # made up for the test
    got = replaced(spark, [f"Tel. {n}, or" for n in numbers])
    for number, new in zip(numbers, got):
        code = re.match(r"\+(?:358|33|44|7|1)(?: \(0\))?", number)[0]
        assert number not in new and new.startswith(f"Tel. {code}"), new
        assert re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", f"Tel. {number}, or")
    digits = [re.sub("[^0-9]", "", new) for new in got]
    assert digits[2] == digits[3] and digits[5] == "440" + digits[6][2:] and digits[7] == digits[8]
    short_and_long = ["+33 12 34", "+4412345678901234568"]
    assert replaced(spark, short_and_long) == short_and_long


def test_other_texts_stay(spark):
    texts = [None, "", "plain words", "4111111111111112 has a wrong check digit", "9111111111111111", "256.1.1.1",
             "version 1.2.3", "2001-02-30", "12345", "a@b", "000-12-3456", "x" * 100_000, "1 2 3 " * 5000]
    assert replaced(spark, texts) == texts


def test_permutations_are_one_to_one(spark):
    number = ps.permute_number(F.col("id"), F.lit(17), F.lit(60), "k", "t")
    text = ps.permute_text(F.lpad(F.col("id").cast("string"), 4, "0"), "k", "t")
    got = spark.range(17 * 60).select(number.alias("n"), text.alias("t"))
    row = got.agg(F.countDistinct("n"), F.min("n"), F.max("n"), F.countDistinct("t")).first()
    assert tuple(row) == (1020, 0, 1019, 1020)
