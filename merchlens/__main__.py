"""Run one job from the command line and save its result.

    python -m merchlens <job> <data_dir> <output_dir> [--master local[8]] [--format parquet]
    python -m merchlens --list

The job's result is written to ``output_dir`` (which must not exist) in the
chosen format.  Jobs that also export files of their own write those below
``spark.merchlens.outputDir`` or the checkpoint directory.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from merchlens.plans import affinity, approx, baskets, clustering, matrices, prepare, recommend, revenue, segments
from merchlens.session import build_session

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "merchant_affinity": affinity.merchant_affinity,
    "affinity_by_snapshot": affinity.affinity_by_snapshot,
    "feed_merchant_affinity": affinity.feed_merchant_affinity,
    "category_affinity": affinity.category_affinity,
    "affinity_drift": affinity.affinity_drift,
    "affinity_matrix_export": affinity.affinity_matrix_export,
    "merchant_reach": affinity.merchant_reach,
    "merchant_pair_reach": affinity.merchant_pair_reach,
    "co_shopping_pairs": affinity.co_shopping_pairs,
    "distinct_customer_merchant_pairs": matrices.distinct_customer_merchant_pairs,
    "distinct_customer_count": matrices.distinct_customer_count,
    "customer_merchant_totals": matrices.customer_merchant_totals,
    "feature_dimension": matrices.feature_dimension,
    "count_matrix_entries": matrices.count_matrix_entries,
    "incidence_entries": matrices.incidence_entries,
    "matrix_axis_counts": matrices.matrix_axis_counts,
    "pivot_txn_counts": matrices.pivot_txn_counts,
    "pivot_txn_amounts": matrices.pivot_txn_amounts,
    "binary_customer_vectors": matrices.binary_customer_vectors,
    "weighted_customer_vectors": matrices.weighted_customer_vectors,
    "principal_components": matrices.principal_components,
    "incidence_matrix_export": matrices.incidence_matrix_export,
    "customer_clustering_run": clustering.customer_clustering_run,
    "weighted_customer_clustering": clustering.weighted_customer_clustering,
    "cluster_model_scoring": clustering.cluster_model_scoring,
    "cluster_cost_sweep": clustering.cluster_cost_sweep,
    "cluster_profiles": clustering.cluster_profiles,
    "customer_shares": recommend.customer_shares,
    "recommendation_terms": recommend.recommendation_terms,
    "top_candidates": recommend.top_candidates,
    "top_unseen_candidates": recommend.top_unseen_candidates,
    "named_top_candidates": recommend.named_top_candidates,
    "wide_affinity_scoring": recommend.wide_affinity_scoring,
    "recommendation_holdout": recommend.recommendation_holdout,
    "monthly_activity": revenue.monthly_activity,
    "monthly_merchant_reach": revenue.monthly_merchant_reach,
    "segment_migration": revenue.segment_migration,
    "segment_migration_merchants": segments.segment_migration_merchants,
    "merchant_details_lookup": revenue.merchant_details_lookup,
    "top_merchants": revenue.top_merchants,
    "potential_revenue_monthly": revenue.potential_revenue_monthly,
    "potential_revenue_with_self": revenue.potential_revenue_with_self,
    "potential_revenue_by_merchant": revenue.potential_revenue_by_merchant,
    "merchant_pair_spend": revenue.merchant_pair_spend,
    "monthly_baskets": baskets.monthly_baskets,
    "basket_counts_by_population": baskets.basket_counts_by_population,
    "frequent_itemsets": baskets.frequent_itemsets,
    "association_rules": baskets.association_rules,
    "format_rule_lines": baskets.format_rule_lines,
    "named_rules": baskets.named_rules,
    "rule_mining_run": baskets.rule_mining_run,
    "segment_rule_sweep": baskets.segment_rule_sweep,
    "rule_sweep_summary": baskets.rule_sweep_summary,
    "category_rule_mining": baskets.category_rule_mining,
    "rule_recommendations": baskets.rule_recommendations,
    "category_sequences": baskets.category_sequences,
    "curate_activity_bucketed": prepare.curate_activity_bucketed,
    "card_id_assignment": prepare.card_id_assignment,
    "unmapped_merchant_keys": prepare.unmapped_merchant_keys,
    "approx_merchant_reach": approx.approx_merchant_reach,
    "approx_customer_count": approx.approx_customer_count,
    "approx_merchant_affinity": approx.approx_merchant_affinity,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m merchlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output_dir", nargs="?", help="folder for the job's result (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.data_dir and args.output_dir):
        parser.error("job, data_dir and output_dir are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"merchlens-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
