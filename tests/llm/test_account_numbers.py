"""Account numbers with other words and numbers behind them."""

from __future__ import annotations

from castgraph.llm import pii


def test_what_follows_an_account_number_is_not_part_of_it(spark):
    # Example numbers that belong to nobody.
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "BE68539007547034",
               "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    behind = ["", " BIC CAIXESBB", " EUR", " CODE 12", " 2024", ", then", " BE68 5390 0754 7034"]
    cases = [(n, b) for n in numbers for b in behind]
    docs = spark.createDataFrame([(i, f"to {n}{b}") for i, (n, b) in enumerate(cases)], "doc_id bigint, text string")
    for r in pii.find_spans(docs).collect():
        number, rest = cases[r["doc_id"]]
        wanted = [(3, 3 + len(number))] + ([(4 + len(number), 3 + len(number) + len(rest))] if "BE" in rest else [])
        assert [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "iban"] == wanted


def test_lengths_name_each_country_once():
    countries = " ".join(pii._IBAN_LENGTHS.values()).split()
    assert len(countries) == len(set(countries))
