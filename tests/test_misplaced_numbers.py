"""Numbers of another country than stated, against a plain version over all records."""

import re

from msgflow import jobs


def test_numbers_of_other_countries(spark, odd_dir):
    countries = jobs.load_table(spark, odd_dir, "countries").collect()
    want = set()
    for source, number in (("messages", "to"), ("inbound", "from")):
        for r in jobs.load_table(spark, odd_dir, source).collect():
            stated = [c.country_code for c in countries if r.country and c.name.casefold() == r.country.strip().casefold()]
            digits = (r[number] or "").removeprefix("+")
            codes = [c.calling_code for c in countries if re.fullmatch("[0-9]+", digits) and digits.startswith(c.calling_code)]
            if stated and codes:
                actual = sorted(c.country_code for c in countries if c.calling_code == max(codes, key=len))
                if min(stated) not in actual:
                    want.add((source, r.partition, r.offset, r[number], min(stated), tuple(actual)))
    found = [(*r[:5], tuple(r.actual)) for r in jobs.misplaced_numbers(spark, odd_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == want != set()
