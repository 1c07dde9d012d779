"""Batch recommendation job for all users, in four checkpointed, resumable phases."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from alsoliked.operators.pairs import count_users
from alsoliked.operators.products import Stripes, spread_tiles
from alsoliked.operators.recommend import (
    generate_candidates,
    recommendation_lists,
    score_candidates,
)
from alsoliked.operators.similarity import neighbor_pairs
from alsoliked.plans.loading import REFORMATTED_LAYOUT, reformat_exports
from alsoliked.plans.options import Options
from alsoliked.rules import NO_RULES, Rules
from alsoliked.sources.files import exists, require_absent
from alsoliked.sources.ratings import PREFERENCES, Layout, read_ratings
from alsoliked.sources.rule_files import RuleFiles
from alsoliked.sources.scratch import scratch_path
from alsoliked.sources.sinks import LIST_WRITERS, write_similarities
from alsoliked.sources.store import Snapshot, TableStore, Transaction
from alsoliked.validation import require_choice

# Phases in execution order, mapped to the options that their output depends on.
_PHASE_OPTIONS = {
    "prepare": ("boolean", "min_preferences"),
    "similarity": (
        "measure",
        "sample_size",
        "seed",
        "threshold",
        "min_support",
        "n_neighbors",
    ),
    "multiply": ("max_preferences", "users", "items", "allowed"),
    "recommend": ("min_evidence", "n_recommendations", "denied"),
}
PHASES = tuple(_PHASE_OPTIONS)


class PhaseError(RuntimeError):
    """The work folder lacks an earlier phase, or holds one that was run with other settings."""


@dataclass(frozen=True)
class AllUsersJob:
    """Job that computes ranked recommendations for every user from preference data.

    Phase outputs: *prepare* writes ``ratings`` and the ``n_users`` property, *similarity* writes
    ``neighbors``, *multiply* writes ``nominations``, and *recommend* writes ``recommendations``.
    Each row of the ``nominations`` table holds candidates as one copy of an item's neighbors and a
    block of the users who rated that item.

    Attributes:
        options: Training and scoring settings.
        source: Directory of text files in ``layout``, or a rating log. Required only by *prepare*.
        output: Output path for one record per user, in ``output_format`` (text or sequencefile).
        raw_exports: Whether the source contains raw exports to reformat before reading.
        similarity_output: Output path for the pruned similarity matrix, written as text.
        rule_files: Files of user and item filters to apply to the recommendations.
        quarantine: Store for invalid lines. If unset, invalid lines fail the job.
        work: Checkpoint directory for resuming on the same input; new input needs a new directory.
            If unset, the job runs in scratch space and *multiply* is fused with *recommend*.
    """

    options: Options
    source: str | DataFrame | None = None
    output: str | None = None
    layout: Layout = PREFERENCES
    raw_exports: bool = False
    output_format: str = "text"
    similarity_output: str | None = None
    rule_files: RuleFiles = RuleFiles()
    quarantine: TableStore | None = None
    work: str | None = None

    def __post_init__(self) -> None:
        require_choice("output format", self.output_format, LIST_WRITERS)
        if not self.layout.integer_ids and (
            self.raw_exports or self.rule_files != RuleFiles()
        ):
            raise ValueError("raw exports and rule files need integer ids")

    def run(
        self, spark: SparkSession, first: str = PHASES[0], last: str = PHASES[-1]
    ) -> Snapshot:
        """Run the pending phases from ``first`` to ``last`` and return a snapshot of the tables."""
        store = TableStore(spark, self.work or scratch_path(spark, "work"))
        pending_phases = self._due_phases(store.snapshot(), first, last)
        export_paths = {"similarity": self.similarity_output, "recommend": self.output}
        for phase in pending_phases:
            if export_paths.get(phase):
                require_absent(spark, export_paths[phase])
        needs_rules = "multiply" in pending_phases or "recommend" in pending_phases
        rules = (
            self.rule_files.read(spark, self.quarantine) if needs_rules else NO_RULES
        )

        for phase in PHASES[: PHASES.index(last) + 1]:
            if phase in pending_phases:
                with store.transaction() as txn:
                    self._run_phase(phase, txn, rules)
                    txn.properties[phase] = self._settings(phase)
            # Export after the phase commits, so a rerun can retry an interrupted export.
            if export_paths.get(phase) and not exists(spark, export_paths[phase]):
                self._export(phase, store.snapshot(), export_paths[phase])
        return store.snapshot()

    def _due_phases(self, snapshot: Snapshot, first: str, last: str) -> list[str]:
        require_choice("phase", first, PHASES)
        require_choice("phase", last, PHASES)
        if PHASES.index(first) > PHASES.index(last):
            raise ValueError(f"phase {first} comes after phase {last}")
        pending_phases = []
        for phase in PHASES[: PHASES.index(last) + 1]:
            saved_settings = snapshot.properties.get(phase)
            if saved_settings is None and PHASES.index(phase) < PHASES.index(first):
                raise PhaseError(
                    f"cannot start at {first}: no {phase} output in {snapshot.path}"
                )
            if saved_settings is None:
                pending_phases.append(phase)
            elif saved_settings != saved_settings | self._settings(phase):
                raise PhaseError(
                    f"{snapshot.path} holds {phase} output for other settings: {saved_settings}"
                )
        return pending_phases

    def _settings(self, phase: str) -> dict:
        all_settings = self.options.describe() | asdict(self.rule_files)
        settings = {name: all_settings[name] for name in _PHASE_OPTIONS[phase]}
        if phase == "prepare" and isinstance(self.source, str):
            settings["source"] = self.source
        return settings

    def _run_phase(self, phase: str, txn: Transaction, rules: Rules) -> None:
        match phase:
            case "prepare":
                ratings = txn.replace(
                    "ratings", self.options.prepare(self._log(txn.spark))
                )
                txn.properties["n_users"] = count_users(ratings).first().n_users
            case "similarity":
                neighbors = self.options.train(
                    txn.read("ratings"), txn.properties["n_users"]
                )
                txn.replace("neighbors", neighbors)
            case "multiply" if self.work is not None:
                candidates = self._nominations(txn, rules)
                txn.replace("nominations", candidates.tiles)
                txn.properties["n_nominations"] = candidates.n_terms
            case "recommend":
                recommendations = score_candidates(
                    self._nominations(txn, rules),
                    txn.read("ratings"),
                    score=self.options.score_rule,
                    rules=rules,
                    min_evidence=self.options.min_evidence,
                    n_best=self.options.n_recommendations,
                )
                txn.replace("recommendations", recommendations)

    def _log(self, spark: SparkSession) -> DataFrame:
        if self.source is None:
            raise PhaseError("the prepare phase needs a source")
        if isinstance(self.source, DataFrame):
            return self.source
        path, layout = self.source, self.layout
        if self.raw_exports:
            path = scratch_path(spark, "formatted")
            layout = REFORMATTED_LAYOUT
            reformat_exports(spark, self.source, path)
        if self.options.boolean:
            layout = layout.without_ratings()
        return read_ratings(spark, path, layout, self.quarantine)

    def _nominations(self, snapshot: Snapshot, rules: Rules) -> Stripes:
        if "nominations" in snapshot:
            tiles = snapshot.read("nominations")
            n_terms = snapshot.properties["n_nominations"]
            return Stripes(spread_tiles(tiles), n_terms, tiles).drop("item_id")
        ratings = snapshot.read("ratings")
        neighbors = snapshot.read("neighbors")
        return generate_candidates(
            ratings, neighbors, rules, self.options.max_preferences
        )

    def _export(self, phase: str, snapshot: Snapshot, path: str) -> None:
        if phase == "similarity":
            write_similarities(neighbor_pairs(snapshot.read("neighbors")), path)
        else:
            write_lists = LIST_WRITERS[self.output_format]
            write_lists(recommendation_lists(snapshot.read("recommendations")), path)
