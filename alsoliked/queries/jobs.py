"""End-to-end jobs that read input files and write output files."""

from pyspark.sql import DataFrame, SparkSession

from alsoliked.plans.all_users import AllUsersJob
from alsoliked.plans.holdout import evaluate_files
from alsoliked.plans.loading import reformat_exports
from alsoliked.plans.one_user import run_cosine_job
from alsoliked.plans.options import Options
from alsoliked.queries import inputs
from alsoliked.sources.ratings import PIPE
from alsoliked.sources.rule_files import RuleFiles
from alsoliked.sources.scratch import scratch_path
from alsoliked.sources.sinks import read_lists_sequence_file, read_similarities
from alsoliked.sources.tables import read_table


def format_rating_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite raw exports with mixed delimiters as tab-separated lines without headers."""
    exports_path = inputs.export_text_files(spark, data_dir, "export_lines")
    return reformat_exports(spark, exports_path, scratch_path(spark, "formatted"))


def item_similarities_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-rated cosine similarity for every item pair in the CSV rating files."""
    return _cosine_job(spark, data_dir, None)


def recommend_one_user_from_csv(
    spark: SparkSession, data_dir: str, user_id: int = 1
) -> DataFrame:
    """Recommend the top ten items for one user from the CSV rating files, using one-way scoring."""
    return _cosine_job(spark, data_dir, user_id)


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per user in the preference files, using co-occurrence and default limits."""
    source = inputs.export_text_files(spark, data_dir, "preference_lines")
    return _recommend(spark, Options("cooccurrence"), source)


def recommend_all_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per user in the preference files, treating preferences as binary."""
    source = inputs.export_text_files(spark, data_dir, "preference_lines")
    return _recommend(
        spark, Options("tanimoto", boolean=True, max_preferences=None), source
    )


def recommend_with_rule_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend eligible items to target users, excluding user-item pairs on the denylist."""
    rule_files = RuleFiles(
        users=inputs.export_rule_list(spark, data_dir, "target_users"),
        items=inputs.export_rule_list(spark, data_dir, "eligible_items"),
        denied=inputs.export_rule_list(spark, data_dir, "deny_pairs"),
    )
    rating_log = read_table(spark, data_dir, "ratings")
    return _recommend(spark, Options("cooccurrence"), rating_log, rule_files=rule_files)


def recommend_allowed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations restricted to user-item pairs on the allowlist."""
    rule_files = RuleFiles(
        allowed=inputs.export_rule_list(spark, data_dir, "allow_pairs")
    )
    rating_log = read_table(spark, data_dir, "ratings")
    return _recommend(spark, Options("tanimoto"), rating_log, rule_files=rule_files)


def export_similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sampled, thresholded and pruned cosine matrix as text, and read it back."""
    rating_log = read_table(spark, data_dir, "ratings")
    output_path = scratch_path(spark, "similarities")
    job = AllUsersJob(
        Options("cosine", threshold=0.1), rating_log, similarity_output=output_path
    )
    job.run(spark, last="similarity")
    return read_similarities(spark, output_path)


def recommend_to_sequence_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every user's recommendations to a SequenceFile, and read them back."""
    rating_log = read_table(spark, data_dir, "ratings")
    output_path = scratch_path(spark, "lists")
    options = Options("cooccurrence", boolean=True, max_preferences=None)
    AllUsersJob(options, rating_log, output_path, output_format="sequencefile").run(
        spark
    )
    return read_lists_sequence_file(spark, output_path)


def recommend_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the all-users job after the similarity phase, then resume using only its work directory."""
    options = Options("cosine")
    work_dir = scratch_path(spark, "work")
    rating_log = read_table(spark, data_dir, "ratings")
    AllUsersJob(options, rating_log, work=work_dir).run(spark, last="similarity")
    resumed_job = AllUsersJob(
        options, output=scratch_path(spark, "lists"), work=work_dir
    )
    return resumed_job.run(spark, first="multiply").read("recommendations")


def recommend_from_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reformat raw exports, then recommend five items to each user with at least three ratings."""
    exports_path = inputs.export_text_files(spark, data_dir, "export_lines")
    options = Options(
        "cooccurrence",
        min_preferences=3,
        threshold=2,
        n_neighbors=20,
        max_preferences=20,
        n_recommendations=5,
    )
    return _recommend(spark, options, exports_path, raw_exports=True).drop("evidence")


def recommend_with_string_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user in the pipe-separated files, preserving string IDs."""
    source = inputs.export_text_files(spark, data_dir, "pipe_train_lines")
    options = Options(
        "cosine_corated", sample_size=None, n_neighbors=50, max_preferences=None
    )
    return _recommend(spark, options, source, layout=PIPE)


def evaluate_holdout_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the pipe-separated training files and report MAE on the holdout files."""
    train_path = inputs.export_text_files(spark, data_dir, "pipe_train_lines")
    test_path = inputs.export_text_files(spark, data_dir, "pipe_test_lines")
    return evaluate_files(
        spark,
        train_path,
        test_path,
        quarantine=inputs.create_temp_store(spark, "quarantine"),
    )


def _cosine_job(spark: SparkSession, data_dir: str, user_id: int | None) -> DataFrame:
    source = inputs.export_text_files(spark, data_dir, "csv_lines")
    output_path = scratch_path(spark, "output")
    quarantine = inputs.create_temp_store(spark, "quarantine")
    return run_cosine_job(spark, source, output_path, user_id, quarantine=quarantine)


def _recommend(
    spark: SparkSession, options: Options, source: str | DataFrame, **job
) -> DataFrame:
    output_path = scratch_path(spark, "lists")
    quarantine = inputs.create_temp_store(spark, "quarantine")
    store = AllUsersJob(options, source, output_path, quarantine=quarantine, **job).run(
        spark
    )
    return store.read("recommendations")
