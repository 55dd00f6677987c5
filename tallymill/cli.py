"""Command-line interface: one subcommand per batch or streaming job, plus `query` for named queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import clustering, connections, ingest, numbers, ratings, text
from tallymill.operators.clustering.lloyd import (
    DEFAULT_STOPPING_CRITERIA,
    INIT_RANGE,
    StopRule,
)
from tallymill.operators.clustering.plane import read_centroid_set
from tallymill.operators.ratings import filter_valid_ratings
from tallymill.operators.recommendation import lists
from tallymill.operators.recommendation.model import FactorModel
from tallymill.operators.words import KEYWORDS
from tallymill.plans.catalog import discover_queries
from tallymill.session import create_session
from tallymill.sources import schemas
from tallymill.sources.quarantine import MalformedLineError
from tallymill.sources.tables import write_table
from tallymill.sources.text_files import read_lines
from tallymill.streaming import connections as connection_streams
from tallymill.streaming import points as point_streams
from tallymill.streaming import ratings as rating_streams
from tallymill.streaming import totals as total_streams
from tallymill.streaming.runner import read_table_stream, read_text_stream

Command = Callable[..., DataFrame]

# Command parameters map to CLI arguments: options if they have a default, otherwise positional.
ARGUMENTS = {
    "files": {"help": "a text file or a folder of them, plain or compressed"},
    "lines": {"help": "a line table, as `archive` writes it"},
    "source": {"help": "a folder in which Parquet files arrive"},
    "output": {"help": "the folder to write"},
    "table": {"help": "the table to write"},
    "folder": {"help": "the folder for the stream's tables and checkpoints"},
    "tables": {"help": "a folder of Parquet tables"},
    "quarantine": {
        "help": "where to keep malformed lines; without it, the job stops at one"
    },
    "replace": {"action": "store_true", "help": "take the place of an existing output"},
    "resume": {
        "action": "store_true",
        "help": "go on from the state that a stopped run saved",
    },
    "keywords": {"nargs": "+", "help": "the words to count"},
    "users": {"nargs": "+", "type": int, "help": "the users to serve"},
    "seen": {"help": "a table of ratings whose movies are not to be recommended again"},
    "k": {"type": int, "help": "the number of clusters"},
    "seed": {"type": int, "help": "the seed of the random start"},
    "start": {
        "help": "a SequenceFile of starting centroids, in place of a random start"
    },
    "box": {
        "nargs": 2,
        "type": float,
        "help": "the range of the random start on both axes",
    },
    "rounds": {"type": int, "help": "the most rounds to run"},
    "tolerance": {
        "type": float,
        "help": "stop once the centroids move less than this in sum",
    },
    "centroid_file": {
        "help": "a SequenceFile to write the centroids to, for a later --start"
    },
    "exports": {
        "action": "store_true",
        "help": "allow quotes, more columns and any rating",
    },
    "centroids": {"help": "a table of centroid sets (set_name, cluster_id, x, y)"},
    "set_name": {"help": "the centroid set to use"},
    "model": {"help": "the folder of the model"},
    "feed": {"choices": sorted(ingest.FEED_FORMATS), "help": "the format of the lines"},
    "schema": {
        "help": "the columns' types, such as 'user_id bigint, ...'; by default inferred"
    },
    "delivery": {
        "help": "a name for this delivery, under which it is merged only once"
    },
    "history": {"help": "a table of earlier ratings to start from"},
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of the queries below",
    },
}
COMMANDS: list[Command] = []


def command(function: Command) -> Command:
    """Register a function as a subcommand named after it, using its docstring as the help text."""
    COMMANDS.append(function)
    return function


@command
def count_lines(spark, files, output):
    """Count the lines in text files and write the count to a new directory."""
    return text.count_lines(spark, files, output)


@command
def report_words(spark, files, keywords=KEYWORDS):
    """Count keywords and list the most and least frequent words."""
    return text.report_words(spark, files, keywords)


@command
def word_frequencies(spark, files, output, replace=False):
    """Rank all words by frequency and export them as tab-separated text."""
    return text.export_word_frequencies(read_lines(spark, files), output, replace)


@command
def count_parity(spark, files, quarantine=None):
    """Count even and odd numbers in files with one integer per line."""
    return numbers.count_parity(spark, files, quarantine)


@command
def total_salaries(spark, files, quarantine=None):
    """Sum salaries by department."""
    return numbers.sum_salaries_by_department(spark, files, quarantine)


@command
def cluster_points(
    spark,
    files,
    output,
    k=5,
    seed=0,
    box=INIT_RANGE,
    start=None,
    rounds=DEFAULT_STOPPING_CRITERIA.max_rounds,
    tolerance=DEFAULT_STOPPING_CRITERIA.tolerance,
    centroid_file=None,
    resume=False,
    quarantine=None,
):
    """Cluster 'x,y' lines with k-means and write the centroids."""
    return clustering.cluster_point_files(
        spark,
        files,
        output,
        k,
        seed,
        start and clustering.read_initial_centroids(spark, start),
        quarantine,
        resume=resume,
        stop=StopRule(rounds, tolerance),
        box=box,
        centroid_file=centroid_file,
    )


@command
def rating_leaders(spark, files, exports=False, quarantine=None):
    """List the top movies and users by average rating."""
    return ratings.list_top_movies_and_users(spark, files, quarantine, exports=exports)


@command
def recommend_movies(spark, files, users, model=None, exports=False, quarantine=None):
    """Tune and evaluate a recommender, then recommend movies to the given users."""
    return ratings.recommend_movies(
        spark, files, users, quarantine, model, exports=exports
    )


@command
def model_exports(spark, files, model=None, quarantine=None):
    """Compute the mean rating and a latent factor for each user and movie in standard CSV files."""
    return ratings.fit_rating_factors(spark, files, quarantine, model)


@command
def recommend_from_model(spark, model, users=None, seen=None):
    """Recommend movies to the given users (default: all) using a saved factor model."""
    seen_ratings = seen and filter_valid_ratings(spark.read.parquet(seen))
    factor_model = FactorModel.load(spark, model)
    return lists.recommend(
        factor_model,
        users=users and lists.get_user_vectors(factor_model, users),
        seen=seen_ratings,
    )


@command
def profile_connections(spark, files, quarantine=None):
    """Count logged connections by protocol, service, flag and label."""
    return connections.profile_connections(spark, files, quarantine)


@command
def train_classifier(spark, files, model=None, quarantine=None):
    """Train and evaluate a classifier that distinguishes normal traffic from attacks."""
    return connections.train_intrusion_classifier(spark, files, quarantine, model)


@command
def score_connections(spark, files, model, quarantine=None):
    """Score connection logs with a saved classifier."""
    return connections.score_connections(spark, files, model, quarantine)


@command
def archive(spark, files, table):
    """Store text files as a line table, with file ids and line numbers."""
    return ingest.archive_files(spark, files, table)


@command
def ingest_feed(spark, feed, lines, table, quarantine=None):
    """Parse a line table into a table of records."""
    return ingest.ingest_feed(
        spark.read.parquet(lines), ingest.FEED_FORMATS[feed], table, quarantine
    )


@command
def ingest_ratings(spark, files, table, schema=None, quarantine=None):
    """Load rating CSV files into a typed table."""
    return ingest.ingest_rating_files(spark, files, table, quarantine, schema)


@command
def split_by_parity(spark, lines, output, replace=False, quarantine=None):
    """Parse a line table of integers and write it partitioned by parity."""
    return numbers.split_by_parity(
        spark.read.parquet(lines), output, quarantine, replace
    )


@command
def merge_words(spark, lines, table, delivery):
    """Merge the word counts from a batch of text into the word count table."""
    text.merge_word_counts(spark.read.parquet(lines), table, delivery)
    return text.get_word_counts_table(spark, table).read()


@command
def merge_ratings(spark, lines, table, delivery, history=None, quarantine=None):
    """Upsert a batch of ratings into the current ratings table."""
    if history is not None:
        ratings.init_current_ratings(spark.read.parquet(history), table)
    ratings.upsert_rating_batch(spark.read.parquet(lines), table, delivery, quarantine)
    return ratings.get_rating_changes(spark, table)


@command
def stream_words(spark, files, folder, interval=None):
    """Maintain running word counts over a stream of text files."""
    return total_streams.keep_word_counts(
        read_text_stream(spark, files), folder, interval
    )


@command
def stream_salaries(spark, files, folder, interval=None):
    """Maintain running salary totals over a stream of salary files."""
    return total_streams.keep_salary_totals(
        read_text_stream(spark, files), folder, interval
    )


@command
def stream_scores(spark, files, model, folder, interval=None):
    """Score incoming connection logs with a saved classifier."""
    lines = read_text_stream(spark, files)
    return connection_streams.score_connection_lines(lines, model, folder, interval)


@command
def stream_connections(spark, source, folder, interval=None):
    """Write incoming connections with exactly-once semantics."""
    stream = read_table_stream(spark, source, schemas.CONNECTIONS_SCHEMA)
    return connection_streams.store_connections(stream, folder, interval)


@command
def stream_hourly_profile(spark, source, folder, interval=None):
    """Count incoming connections and attacks by hour, protocol and flag."""
    stream = read_table_stream(spark, source, schemas.CONNECTIONS_SCHEMA)
    return connection_streams.keep_hourly_profile(stream, folder, interval)


@command
def stream_bursts(spark, source, folder, interval=None):
    """Sessionize incoming attacks into bursts per sensor."""
    stream = read_table_stream(spark, source, schemas.CONNECTIONS_SCHEMA)
    return connection_streams.keep_attack_bursts(stream, folder, interval)


@command
def stream_movie_means(spark, source, folder, interval=None):
    """Maintain each movie's mean rating as ratings are inserted and updated."""
    stream = read_table_stream(spark, source, schemas.RATINGS_SCHEMA)
    return rating_streams.keep_movie_means(stream, folder, interval)


@command
def stream_recommendations(spark, source, folder, interval=None):
    """Update a factor model and each user's recommendations from a stream of ratings."""
    stream = read_table_stream(spark, source, schemas.RATINGS_SCHEMA)
    return rating_streams.keep_recommendations(stream, folder, interval)


@command
def stream_cluster_windows(spark, source, centroids, set_name, folder, interval=None):
    """Aggregate incoming points by fixed centroid over sliding one-week windows."""
    fixed_centroids = read_centroid_set(spark.read.parquet(centroids), set_name)
    stream = read_table_stream(spark, source, schemas.POINTS_SCHEMA)
    return point_streams.keep_cluster_windows(stream, fixed_centroids, folder, interval)


@command
def stream_centroids(spark, source, centroids, set_name, folder, interval=None):
    """Update centroids incrementally from each day's incoming points."""
    initial_centroids = read_centroid_set(spark.read.parquet(centroids), set_name)
    stream = read_table_stream(spark, source, schemas.POINTS_SCHEMA)
    return point_streams.follow_points(stream, initial_centroids, folder, interval)


@command
def query(spark, name, tables):
    """Run a named query on a directory of tables."""
    return discover_queries()[name](spark, tables)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="tallymill")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in COMMANDS:
        summary = function.__doc__
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **ARGUMENTS[name])
            else:
                option = f"--{name.replace('_', '-')}"
                subparser.add_argument(
                    option, default=parameter.default, **ARGUMENTS[name]
                )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet table"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="the number of rows to print"
        )
        subparser.set_defaults(function=function)
        if function is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{n}\n    {q.__doc__}" for n, q in discover_queries().items()
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    function, save_path, num_rows = (
        args.pop(key) for key in ("function", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    try:
        result = function(
            spark or create_session(f"tallymill {function.__name__}"), **args
        )
        (result if save_path is None else write_table(result, save_path)).show(
            num_rows, truncate=False
        )
    except (MalformedLineError, FileExistsError, FileNotFoundError) as error:
        print(f"tallymill: {error}", file=sys.stderr)
        return 1
    return 0
