from tidewater.operators.chains import chain_ends


def test_chains_of_any_length_end_and_circles_are_left_out(spark):
    links = {k: k + 1 for k in range(100)} | {200 + k: 50 for k in range(40)} | {300: 301, 301: 302, 302: 300, 303: 300, 304: 304, 400: 401}
    ends = {r.id: r.end for r in chain_ends(spark.createDataFrame([*links.items()], "id long, next long")).collect()}
    assert ends == {k: 401 if k == 400 else 100 for k in links if k < 300 or k == 400}
    assert chain_ends(spark.createDataFrame([], "id long, next long")).count() == 0
