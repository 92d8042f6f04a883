"""Command line: run one job over a tables folder and write its result.

    python -m cellnet.cli <job> <tables_dir> <output_dir> [--master local[8]]

The result is written as Parquet to ``output_dir`` (replaced if present).
Jobs that keep their own tables (stores, checkpoints) put them below
``spark.checkpoint.dir``; pass ``--checkpoint-dir`` to set it.
"""

from __future__ import annotations

import argparse

from cellnet.plans import batch_scoring, evaluation, ingest, layer_jobs, profiling, pruning, scoring, trained_models, training
from cellnet.session import build_session
from cellnet.streaming import jobs as streaming

JOBS = {
    "score": scoring.forward_pass,
    "score-dense": scoring.dense_bias_forward_pass,
    "score-deep": scoring.deep_forward_pass,
    "predict": scoring.argmax_predict,
    "errors": evaluation.misclassified,
    "accuracy": evaluation.accuracy,
    "loss": evaluation.cross_entropy,
    "confusion": evaluation.confusion_matrix,
    "evaluate": evaluation.model_evaluate,
    "prune-compare": pruning.model_disagreement,
    "prune-sweep": pruning.filter_prune_sweep,
    "version-compare": pruning.model_version_disagreement,
    "ingest-images": ingest.image_ingest,
    "ingest-labels": ingest.label_ingest,
    "export-models": ingest.model_export,
    "merge-parameters": ingest.weights_upsert,
    "check-cells": layer_jobs.cell_quality_report,
    "check-models": layer_jobs.model_completeness_check,
    "profile-layers": profiling.layer_sparsity_profile,
    "stream-images": streaming.stream_image_ingest,
    "stream-labels": streaming.stream_label_upsert,
    "stream-scores": streaming.stream_scoring,
    "train": training.model_fit,
    "train-deep": training.deep_model_fit,
    "train-and-score": trained_models.train_store_score,
    "select-network": trained_models.network_selection,
    "prune-and-retrain": trained_models.prune_and_retrain,
    "score-batches": batch_scoring.scoring_by_batch,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a cellnet job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, args.shuffle_partitions, args.checkpoint_dir)
    JOBS[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)
    spark.stop()


if __name__ == "__main__":
    main()
