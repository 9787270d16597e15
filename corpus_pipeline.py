"""Build a training mix from raw documents in five stages.

Each stage takes (spark, docs, sf_dir) and returns the retained documents. The first four preserve
the input schema; the last emits one row per sampled occurrence of a document and adds an `epoch`
column. See each operator's docstring for how it handles null, empty and duplicate rows.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from envpromote.common.locations import Location
from envpromote.common.scratch import create_scratch_dir
from envpromote.common.session import build_session
from envpromote.errors import ConflictError
from envpromote.llm.decontamination import decontaminate
from envpromote.llm.mixing import mix_sources
from envpromote.llm.quality import apply_quality_rules
from envpromote.llm.queries import (
    MIXTURE,
    SURROGATE_KEY_SETTING,
    read_table,
    get_surrogate_secret,
)
from envpromote.llm.simhash import drop_near_duplicates
from envpromote.llm.surrogates import pseudonymize_pii


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop short, repetitive or mostly boilerplate documents."""
    return apply_quality_rules(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), "documents", width=10
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize names, addresses and numbers without dropping any documents."""
    return pseudonymize_pii(docs, get_surrogate_secret(spark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, MIXTURE)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("source_mix", mix),
]


def write_mix(spark: SparkSession, data_dir: str, output: Location) -> DataFrame:
    """Run all stages on the `documents` table and write the mix to the new directory `output`.

    Intermediate results are materialized under `spark.checkpoint.dir`, so executor loss never
    recomputes a completed stage. These tables are roughly the size of the corpus and the first
    three still contain PII, so each is deleted as soon as the next one is written.
    """
    if output.exists():
        raise ConflictError(f"{output.path} already exists")
    docs = read_table(spark, data_dir, "documents")
    scratch_dir = create_scratch_dir(spark, "corpus")
    stage_dirs = [scratch_dir / name for name, _ in STAGES[:-1]] + [output]
    try:
        for index, (_, stage) in enumerate(STAGES):
            docs = stage_dirs[index].write(stage(spark, docs, data_dir))
            if index:
                stage_dirs[index - 1].remove()
    finally:
        scratch_dir.remove()
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the table `documents`, written to a new folder under `spark.checkpoint.dir`."""
    return write_mix(spark, sf_dir, create_scratch_dir(spark, "mix"))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline via `spark-submit`. Unlike `run`, this rejects the public surrogate key."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    options = parser.parse_args(argv)
    spark = build_session()
    if not spark.conf.get(SURROGATE_KEY_SETTING, None):
        parser.error(f"set {SURROGATE_KEY_SETTING} to a secret of your own")
    write_mix(spark, options.data, Location(spark, options.output))


if __name__ == "__main__":
    main()
