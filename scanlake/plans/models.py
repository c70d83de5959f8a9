"""Statistical models of the quality metrics: site effects and abnormal scans.

site_predictability
    How well a scan's site can be told from its quality metrics, as
    held-out accuracy of a multinomial logistic regression trained with
    Spark ML.  Scans are split by participant, so no participant is in both
    the training and the test set.  Accuracy well above the majority rate
    means site effects remain in the metrics.
scan_anomaly_model
    A Gaussian model of normal metric profiles per modality and scan type:
    means and covariance of the standardised metrics are aggregated on the
    executors (one row of sums per group), inverted on the driver (a
    matrix per group, its size fixed by the number of metrics), and every
    scan is scored by its Mahalanobis distance in an Arrow-batched pandas
    UDF.
site_harmonization
    Location and scale effects of each site on each metric, shrunk towards
    the site's average effect over all metrics (the empirical Bayes step of
    ComBat, Johnson, Li and Rabinovic 2007, without covariates), and the
    measurements adjusted for them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.config import shared_dir
from scanlake.functions.predicates import is_number
from scanlake.operators.relational import join_null_safe
from scanlake.plans import etl
from scanlake.plans.views import standard_threshold_rows
from scanlake.profile import DEFAULT_THRESHOLD


def _metric_features(scans: DataFrame, metrics: list[str]) -> DataFrame:
    """Standardised metrics per row, missing values imputed with the mean (zero).

    The means and deviations are one aggregate row (two numbers per metric),
    brought to the driver and applied as literals.
    """
    stats = scans.agg(*[F.avg(F.when(is_number(m), F.col(m))).alias(f"mu_{m}") for m in metrics],
                      *[F.stddev(F.when(is_number(m), F.col(m))).alias(f"sd_{m}")
                        for m in metrics]).first()
    z = []
    for m in metrics:
        mu = stats[f"mu_{m}"] or 0.0
        sd = stats[f"sd_{m}"] or 1.0
        z.append(F.coalesce(F.when(is_number(m), (F.col(m) - F.lit(mu)) / F.lit(sd if sd > 0 else 1.0)),
                            F.lit(0.0)).alias(f"z_{m}"))
    return scans.select(*scans.columns, *z)


def site_predictability(anat: DataFrame, bold: DataFrame, test_share: float = 0.2,
                        max_iter: int = 50) -> DataFrame:
    """Held-out accuracy of predicting the site from the metrics, per modality."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    results = []
    for scans, mod in ((anat, "anat"), (bold.filter(F.col("fd_threshold") == "0.2 mm"), "bold")):
        metrics = etl.metric_columns(scans, mod)
        base = scans.filter(F.col("site").isNotNull() & (F.col("site") != "")) \
            .select("study", "site", "subject_id", *metrics)
        feats = _metric_features(base, metrics)
        split = F.abs(F.xxhash64("study", "subject_id")) % 1000 < int(test_share * 1000)
        # The solver passes over the training rows many times: cut the
        # lineage so each pass reads the features, not the whole pipeline.
        shared_dir(scans.sparkSession)
        feats = feats.withColumn("_test", split).checkpoint(eager=True)
        train = feats.filter(~F.col("_test"))
        test = feats.filter(F.col("_test"))
        counts = train.groupBy("site").count().orderBy(F.desc("count"), "site").collect()
        if not counts:
            continue
        indexer = StringIndexer(inputCol="site", outputCol="label", handleInvalid="keep")
        assembler = VectorAssembler(inputCols=[f"z_{m}" for m in metrics], outputCol="features")
        lr = LogisticRegression(maxIter=max_iter, family="multinomial", regParam=0.01)
        model = Pipeline(stages=[indexer, assembler, lr]).fit(train)
        summary = model.transform(test).agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg((F.col("site") == F.lit(counts[0]["site"])).cast("double")).alias("majority")
        ).first()
        results.append((mod, sum(r["count"] for r in counts), summary["n_test"], len(counts),
                        counts[0]["site"], summary["majority"], summary["accuracy"]))
    return anat.sparkSession.createDataFrame(
        results, "modality string, n_train long, n_test long, n_sites long, majority_site string, "
                 "majority_rate double, accuracy double")


def _gram_sums(feats: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(metrics):
        for b in metrics[i:]:
            aggs.append(F.sum(F.col(f"z_{a}") * F.col(f"z_{b}")).alias(f"_s_{a}__{b}"))
    return feats.groupBy(*keys).agg(*aggs)


def one_threshold_rows(bold: DataFrame) -> DataFrame:
    """Functional rows at the default threshold, or at the first other one a scan has."""
    other = F.col("fd_threshold").isNull() | (F.col("fd_threshold") != DEFAULT_THRESHOLD)
    order = F.struct(F.coalesce(other, F.lit(True)).alias("o"), F.coalesce("fd_threshold", F.lit("~")).alias("t"))
    chosen = bold.groupBy("bids_name", "study").agg(F.min(order).alias("_chosen"))
    return join_null_safe(bold, chosen, ["bids_name", "study"]).filter(order == F.col("_chosen")).drop("_chosen")


def scan_anomaly_model(anat: DataFrame, bold: DataFrame, ridge: float = 1e-3) -> DataFrame:
    """Mahalanobis distance of every scan row's metric profile from its group's."""
    parts = []
    for scans, mod in ((anat, "anat"), (one_threshold_rows(bold), "bold")):
        metrics = etl.metric_columns(scans, mod)
        keys = ["modality", "scan_type"]
        base = scans.select(*keys, "bids_name", "file_name", "line_no", "new_id", *metrics)
        # Standardise within each group: group means and deviations, joined back.
        mu = base.groupBy(*keys).agg(
            *[F.avg(F.when(is_number(m), F.col(m))).alias(f"_mu_{m}") for m in metrics],
            *[F.stddev(F.when(is_number(m), F.col(m))).alias(f"_sd_{m}") for m in metrics])
        j = join_null_safe(base, mu, keys)
        z = []
        for m in metrics:
            sd = F.when(F.col(f"_sd_{m}") > 0, F.col(f"_sd_{m}")).otherwise(F.lit(1.0))
            z.append(F.coalesce(F.when(is_number(m), (F.col(m) - F.col(f"_mu_{m}")) / sd),
                                F.lit(0.0)).alias(f"z_{m}"))
        used = F.aggregate(F.array(*[is_number(m).cast("int") for m in metrics]), F.lit(0),
                           lambda acc, x: acc + x)
        shared_dir(scans.sparkSession)
        feats = j.select(*keys, "bids_name", "file_name", "line_no", "new_id", *z,
                         used.alias("metrics_used")).checkpoint(eager=True)
        gram = _gram_sums(feats, keys, metrics)
        # One row per group: its covariance, inverted on the driver.
        # Bounded: one row per group, k*(k+1)/2 sums each.
        inv_rows = []
        k = len(metrics)
        for row in gram.collect():
            n = max(row["_n"] - 1, 1)
            cov = np.zeros((k, k))
            for i, a in enumerate(metrics):
                for jx in range(i, k):
                    v = (row[f"_s_{a}__{metrics[jx]}"] or 0.0) / n
                    cov[i, jx] = cov[jx, i] = v
            inv = np.linalg.pinv(cov + ridge * np.eye(k))
            inv_rows.append((row["modality"], row["scan_type"], [float(x) for x in inv.ravel()]))
        inv_df = feats.sparkSession.createDataFrame(
            inv_rows, "modality string, scan_type string, inv array<double>")
        scored = join_null_safe(feats, F.broadcast(inv_df), keys)
        vec = F.array(*[F.col(f"z_{m}") for m in metrics])
        parts.append(scored.select(*keys, "bids_name", "file_name", "line_no", "new_id",
                                   "metrics_used", _mahalanobis(k)(vec, F.col("inv")).alias("distance")))
    return parts[0].unionByName(parts[1])


def _mahalanobis(k: int):
    @F.pandas_udf("double")
    def dist(z: pd.Series, inv: pd.Series) -> pd.Series:
        zs = np.vstack(z.to_numpy()) if len(z) else np.zeros((0, k))
        a = np.vstack(inv.to_numpy()).reshape(-1, k, k) if len(inv) else np.zeros((0, k, k))
        d2 = np.einsum("ni,nij,nj->n", zs, a, zs)
        return pd.Series(np.sqrt(np.maximum(d2, 0.0)))

    return dist


def site_harmonization(long: DataFrame) -> DataFrame:
    """Site-adjusted measurements with shrunk location and scale effects.

    For each modality and metric: grand mean and pooled standard deviation;
    for each site: standardised mean shift (gamma) and variance ratio
    (delta).  Gamma is shrunk towards the site's mean gamma over all metrics
    with weight given by its spread (tau squared); delta towards the site's
    mean delta.  The adjusted value removes the shrunk shift and scale.
    """
    rows = standard_threshold_rows(long).filter(is_number("measurement"))
    mk = ["modality", "metric"]
    # The deviation within sites: the shifts between them are what is removed.
    sites = rows.groupBy(*mk, "site").agg(F.count(F.lit(1)).alias("n"), F.sum("measurement").alias("s"),
                                          F.coalesce(F.var_samp("measurement"), F.lit(0.0)).alias("v"))
    free = F.sum(F.col("n") - 1)
    pooled = sites.groupBy(*mk).agg(
        (F.sum("s") / F.sum("n")).alias("grand"),
        F.when(free > 0, F.sqrt(F.sum((F.col("n") - 1) * F.col("v")) / free)).alias("pooled_sd"))
    # Effects have a row per metric or site: they are sent to the measurements, which are not shuffled.
    z = join_null_safe(rows, F.broadcast(pooled), mk).withColumn(
        "z", (F.col("measurement") - F.col("grand"))
        / F.when(F.col("pooled_sd") > 0, F.col("pooled_sd")).otherwise(F.lit(1.0)))
    site_keys = ["modality", "metric", "site"]
    per_site = z.groupBy(*site_keys).agg(F.count(F.lit(1)).alias("n_site"),
                                         F.avg("z").alias("gamma_hat"),
                                         F.var_samp("z").alias("delta_hat"))
    per_site = per_site.withColumn("delta_hat", F.coalesce(F.col("delta_hat"), F.lit(1.0)))
    prior = per_site.groupBy("modality", "site").agg(
        F.avg("gamma_hat").alias("gamma_bar"), F.var_samp("gamma_hat").alias("tau2"),
        F.avg("delta_hat").alias("delta_bar"))
    eff = join_null_safe(per_site, F.broadcast(prior), ["modality", "site"])
    tau2 = F.coalesce(F.col("tau2"), F.lit(0.0))
    n = F.col("n_site")
    gamma_star = F.when(n * tau2 + F.col("delta_hat") > 0,
                        (n * tau2 * F.col("gamma_hat") + F.col("delta_hat") * F.col("gamma_bar"))
                        / (n * tau2 + F.col("delta_hat"))).otherwise(F.col("gamma_hat"))
    delta_star = (n * F.col("delta_hat") + F.lit(2.0) * F.col("delta_bar")) / (n + F.lit(2.0))
    eff = eff.select(*site_keys, "n_site", gamma_star.alias("location_effect"),
                     delta_star.alias("scale_effect"))
    adj = join_null_safe(z, F.broadcast(eff), site_keys)
    adjusted = F.col("grand") + F.when(F.col("pooled_sd") > 0, F.col("pooled_sd")).otherwise(F.lit(1.0)) * (F.col("z") - F.col("location_effect")) \
        / F.sqrt(F.when(F.col("scale_effect") > 0, F.col("scale_effect")).otherwise(F.lit(1.0)))
    return adj.select("modality", "metric", "study", "site", "bids_name", "file_name", "line_no",
                      "new_id", "measurement", "location_effect", "scale_effect",
                      adjusted.alias("adjusted_measurement"))
