from tidewater.synthetic import ALPHABET, generate_people
from tidewater.schemas import PERSON


def test_same_rows_for_any_partition_count(spark):
    a = generate_people(spark, 500, seed=11, partitions=1)
    b = generate_people(spark, 500, seed=11, partitions=7)
    assert a.schema == PERSON
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = generate_people(spark, 500, seed=12, partitions=3)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_fields_stay_in_range(spark):
    rows = generate_people(spark, 2000, seed=5).collect()
    assert all(0 <= r.id <= 9999 and 1965 <= r.dob_year <= 1984 and 1 <= r.dob_month <= 12
               and 0 <= r.salary <= 9_999_998 for r in rows)
    assert all(len(r.name) == 10 and len(r.gender) == 5 for r in rows)
    assert set("".join(r.name for r in rows)) <= set(ALPHABET)
    assert {r.dob_month for r in rows} == set(range(1, 13))
