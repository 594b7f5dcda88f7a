"""Command-line interface: ``python -m cardworth <command>``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardworth.operators.ensembles import BoostingConfig, ForestConfig
from cardworth.plans import etl, explanation, study, valuation
from cardworth.plans.study import STAGES, StudyConfig

log = logging.getLogger("cardworth")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"cardworth {args.command}")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    try:
        _run_command(spark, args).show()
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    match args.command:
        case "gold":
            return etl.publish_gold(spark, args.input, args.output, args.as_of)
        case "ingest":
            return etl.publish_downloads(
                spark, args.input, args.output, args.as_of, args.id_field
            )
        case "train":
            return study.train_models(
                spark,
                args.input,
                args.output,
                args.encoder,
                args.stages,
                _build_config(args),
            )
        case "boost":
            return study.train_single_baseline(
                spark, args.input, args.output, args.rounds, _build_config(args)
            )
        case "score":
            return valuation.score_catalogue(
                spark, args.input, args.model, args.output, args.as_of
            )
        case "report":
            explanation.write_shap_summary(spark, args.input)
            return explanation.report_importance(spark, args.input)
        case _:
            return study.run_full_pipeline(
                spark,
                args.input,
                args.output,
                args.encoder,
                args.as_of,
                args.bulk_type,
                _build_config(args),
                args.id_field,
            )


def _build_config(args: argparse.Namespace) -> StudyConfig:
    config = StudyConfig(
        key=args.key,
        target=args.target,
        features=tuple(args.features),
        test_share=args.test_share,
        exact_split=args.split == "exact",
        split_seed=args.seed,
        forest=ForestConfig(max_bins=args.max_bins),
        boosting=BoostingConfig(max_bins=args.max_bins),
    )
    if args.command == "boost":
        return config
    settings = {
        name: getattr(args, name)
        for name in ("epochs", "rate", "batch_size", "shards", "tune_encoder")
    }
    return replace(config, max_length=args.max_length).for_networks(**settings)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cardworth", description="Price modelling for trading-card catalogues."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, description: str, input_help: str, output_help: str | None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("input", help=input_help)
        if output_help:
            subparser.add_argument("output", help=output_help)
        return subparser

    catalogue_help = "raw cards as JSON or .parquet"
    downloads_help = "a folder of JSON files, or a .parquet landing table"
    gold = add_command(
        "gold",
        "clean one catalogue into a gold table",
        catalogue_help,
        "the gold table, ending in .parquet",
    )
    ingest = add_command(
        "ingest",
        "publish a gold table per type of download",
        downloads_help,
        "a folder",
    )
    train = add_command(
        "train",
        "train, save, explain and compare models",
        "a gold table",
        "the models folder",
    )
    boost = add_command(
        "boost", "train one long boosted model", "a gold table", "the models folder"
    )
    score = add_command(
        "score",
        "value a catalogue with a saved model",
        catalogue_help,
        "the scored table",
    )
    add_command(
        "report", "summarise the stored attributions", "the models folder", None
    )
    full = add_command(
        "full", "ingest downloads, then train all models", downloads_help, "a folder"
    )

    for cmd in (gold, ingest, score, full):
        cmd.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="count card ages to this day",
        )
    for cmd in (ingest, full):
        cmd.add_argument(
            "--id-field",
            help="the text field that identifies a card, if records have no card_id",
        )
    defaults = StudyConfig()
    for cmd in (train, boost, full):
        cmd.add_argument(
            "--key", default=defaults.key, help="the column that identifies a row"
        )
        cmd.add_argument(
            "--target", default=defaults.target, help="the price column to learn"
        )
        cmd.add_argument(
            "--features",
            nargs="+",
            default=defaults.features,
            help="the statistics to learn from",
        )
        cmd.add_argument(
            "--test-share",
            type=float,
            default=defaults.test_share,
            help="the share of rows to hold out",
        )
        cmd.add_argument(
            "--split",
            choices=["exact", "hash"],
            default="exact",
            help="hash decides by each key alone",
        )
        cmd.add_argument(
            "--seed",
            type=int,
            default=defaults.split_seed,
            help="the seed of the split",
        )
        cmd.add_argument(
            "--max-bins",
            type=int,
            default=defaults.boosting.max_bins,
            help="bins per feature for trees",
        )
    for cmd in (train, full):
        cmd.add_argument(
            "--encoder",
            required=cmd is full,
            help="a folder with the pretrained wordpieces table",
        )
        cmd.add_argument(
            "--epochs", type=int, default=5, help="epochs for both networks"
        )
        cmd.add_argument(
            "--rate",
            type=float,
            default=defaults.hybrid.rate,
            help="AdamW rate for both networks",
        )
        cmd.add_argument(
            "--batch-size",
            type=int,
            default=defaults.hybrid.batch_size,
            help="rows per training step",
        )
        cmd.add_argument(
            "--shards",
            type=int,
            default=defaults.hybrid.shards,
            help="tasks that train in parallel",
        )
        cmd.add_argument(
            "--max-length",
            type=int,
            help="tokens that the networks read, markers included",
        )
        cmd.add_argument(
            "--tune-encoder", action="store_true", help="train the text encoder too"
        )
    train.add_argument(
        "--stages", nargs="+", choices=list(STAGES), default=list(STAGES)
    )
    boost.add_argument("--rounds", type=int, default=1_000)
    score.add_argument("--model", required=True, help="the folder of one saved model")
    full.add_argument(
        "--bulk-type", default="oracle_cards", help="the type of download to train on"
    )
    return parser
