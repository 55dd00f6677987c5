"""End-to-end CLI tests, from input files to printed output. Malformed lines are synthetic."""

import pytest

from tallymill import cli
from tallymill.operators.recommendation.model import FACTORS_SCHEMA, FactorModel
from tallymill.sources.tables import create_small_df
from tests.support import make_connection_line, read_sorted_lines, rows, write_files

FILES = {
    "prose": "to be\nor not to be\n",
    "integers": "1\n2\n3\n",
    "salaries": "QA 5\nQA 7\n",
    "points": "1,1\n3,3\n",
    "ratings": "movieId,rating,userId\n7,5,10\n",
    "logs": f"{make_connection_line()}\n{make_connection_line(dst_bytes=0, label='flood.')}\n"
    * 9,
}

# Each case runs its commands in order; the last command must print the expected text.
CLI_CASES = [
    (["count-lines {prose} {out}"], "|Line|2  |"),
    (["report-words {prose} --keywords or not"], "|keyword|not |1  |"),
    (
        ["word-frequencies {prose} {out}", "word-frequencies {prose} {out} --replace"],
        "|be  |2  |1",
    ),
    (["count-parity {integers}"], "|1     |2    |0    |"),
    (["total-salaries {salaries}"], "|QA        |12   |"),
    (
        [
            "cluster-points {points} {out} --k 1",
            "cluster-points {points} {out} --resume",
        ],
        "|2.0|2.0|",
    ),
    (
        [
            "cluster-points {points} {out} --k 1 --box 5 9 --rounds 1 --centroid-file {other}",
            "cluster-points {points} {out} --start {other} --tolerance 0.5",
        ],
        "|2.0|2.0|2  |1     |true",
    ),
    (["rating-leaders {ratings}"], "|movie|1   |7  |5.0"),
    (
        ["rating-leaders {ratings} --exports", "model-exports {ratings}"],
        "|user |10 |1        |5.0",
    ),
    (["ingest-ratings {ratings} {out}"], "|7       |5     |10     |"),
    (["profile-connections {logs}"], "|flood.  |9  |1"),
    (
        [
            "train-classifier {logs} --model {other}",
            "stream-scores {logs} {other} {out}",
        ],
        "|true ",
    ),
    (
        ["train-classifier {logs} --model {other}", "score-connections {logs} {other}"],
        "|flood. |-",
    ),
    (
        ["archive {salaries} {other}", "ingest-feed salary_lines {other} {out}"],
        "|QA        |7 ",
    ),
    (["archive {integers} {other}", "split-by-parity {other} {out}"], "|even  |2 "),
    (["archive {prose} {other}", "merge-words {other} {out} monday"], "|to  |2  |"),
    (
        [
            "archive {ratings} {other}",
            "merge-ratings {other} {out} monday --history {t}/ratings.parquet",
        ],
        "|unchanged|",
    ),
    (["stream-words {prose} {out}"], "|to  |2  |"),
    (["stream-salaries {salaries} {out}"], "|QA        |2  |12 "),
    (["stream-connections {t}/connections.parquet {out}"], "|timing"),
    (["stream-hourly-profile {t}/connections.parquet {out}"], "|tcp "),
    (["stream-bursts {t}/connections.parquet {out}"], "|2025-03-03"),
    (["stream-movie-means {t}/ratings.parquet {out}"], "|n_users|"),
    (["stream-recommendations {t}/ratings.parquet {out}"], "|12  |"),
    (
        [
            "stream-cluster-windows {t}/points.parquet {t}/start_centroids.parquet k2 {out}"
        ],
        "|2025-02",
    ),
    (
        ["stream-centroids {t}/points.parquet {t}/start_centroids.parquet k2 {out}"],
        "|2025-03-09",
    ),
    (["query keyword_counts {t}"], "|WORLD|1  |"),
]


@pytest.mark.parametrize(
    "commands, printed", CLI_CASES, ids=[c[-1].split()[0] for c, _ in CLI_CASES]
)
def test_command(spark, awkward_tables, tmp_path, capsys, commands, printed):
    paths = {
        name: write_files(tmp_path / name, {"1.txt": text})
        for name, text in FILES.items()
    }
    paths |= {"out": tmp_path / "out", "other": tmp_path / "other", "t": awkward_tables}
    for command in commands:
        capsys.readouterr()
        assert cli.main(command.format(**paths).split(), spark) == 0
    assert printed in capsys.readouterr().out


def test_saved_model_recommends_unseen_movies_to_selected_users(spark, tmp_path):
    model_path, seen_path, output_path = (
        str(tmp_path / name) for name in ("model", "seen", "lists")
    )
    factors = [(kind, i, 1, [i]) for kind in ("user", "movie") for i in (1, 2)]
    FactorModel(create_small_df(spark, factors, FACTORS_SCHEMA), 1).save(model_path)
    create_small_df(
        spark, [(2, 2, 5)], "user_id int, movie_id int, rating int"
    ).write.parquet(seen_path)
    cli.main(
        f"recommend-from-model {model_path} --users 2 --seen {seen_path} --save {output_path}".split(),
        spark,
    )
    assert rows(spark.read.parquet(output_path)) == [(2, 1, 1, 2.0)]


def test_save_option_writes_result_as_parquet(spark, tmp_path):
    input_path = write_files(tmp_path / "in", {"a": "1\nx"})
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "count-parity",
            input_path,
            "--quarantine",
            str(tmp_path / "bad"),
            "--save",
            output_path,
        ],
        spark,
    )
    assert rows(spark.read.parquet(output_path)) == [(0, 1, 1)]


def test_strict_mode_is_default_and_fails_with_clear_error(spark, tmp_path, capsys):
    input_path = write_files(tmp_path / "in", {"a": "1,2\nx"})
    output_path = write_files(tmp_path / "out", {"part-0": "earlier"})
    assert cli.main(["cluster-points", input_path, output_path], spark) == 1
    assert cli.main(["recommend-movies", input_path, "10", "12"], spark) == 1
    messages = capsys.readouterr().err.splitlines()
    assert [message.split(":")[1] for message in messages] == [
        " malformed point line",
        " malformed rating line",
    ]
    assert read_sorted_lines(tmp_path / "out") == ["earlier"]
