import json
import os

import pytest

from tidewater.schemas import PERSON_FILE
from tidewater.sources.layouts import read_json_files
from tidewater.storage import local_path

FIELDS = PERSON_FILE.names


@pytest.fixture()
def records(spark, scratch):
    """The records found in one file of this text, as dicts without nulls."""
    os.makedirs(local_path(scratch))
    made = []

    def read(text):
        made.append(f"{local_path(scratch)}/{len(made)}.json")
        with open(made[-1], "w", encoding="utf-8", newline="") as f:
            f.write(text)
        rows = read_json_files(spark, made[-1], PERSON_FILE).collect()
        assert all(r.path.endswith(made[-1]) for r in rows)
        return [{k: v for k, v in r.asDict().items() if v is not None and k != "path"} for r in rows]

    return read


# People made up for the test.
PEOPLE = [{"id": 1, "name": "Zoë \n \"Q\" , ]"}, {"firstname": "A", "middlename": "", "lastname": " B ", "salary": 5}, {"id": 2, "gender": "f", "dob_year": 1970, "dob_month": 2}]


@pytest.mark.parametrize("indent", [None, 0, 3])
def test_an_array_gives_the_same_records_in_every_layout(records, indent):
    mixed = [*PEOPLE, None, 5, "text", [{"id": 9}], {}, {"other": 1}, PEOPLE[0]]
    assert records("\n " + json.dumps(mixed, indent=indent, ensure_ascii=False) + "\n\n") == [*PEOPLE, PEOPLE[0]]


def test_fields_of_another_type_or_size_are_null(records):
    odd = {"id": 2**31, "name": 7, "firstname": ["x"], "dob_year": "1970", "dob_month": 1.0, "salary": 2**31 - 1}
    assert records(json.dumps([odd], indent=1)) == records(json.dumps(odd)) == [{"salary": 2**31 - 1}]


def test_other_files_are_read_line_by_line(records):
    # Damaged files made up for the test: no valid array as a whole.
    line = '{"id":1},'
    assert records(f'[\n{line}\n{{"id":2,\n"name":"x"}}\n]]') == [{"id": 1}]
    assert records(f'{line}\n\noops\n[{{"id":3}},null]\n{{"id":4}}') == [{"id": 1}, {"id": 3}, {"id": 4}]
    assert records('[{"id":1}]\n[{"id":2}]') == [{"id": 1}, {"id": 2}]
    assert records('[{"id":1}],"b":[2]') == records('[{"id":1}]} x') == records('[{"id":1}]]x[') == [{"id": 1}]
    assert records("") == records("[]") == records("[") == []
