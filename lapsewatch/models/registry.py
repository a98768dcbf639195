"""A model registry that tracks numbered versions and which one is in production."""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.models.training import MODEL_FOLDER
from lapsewatch.sources.storage import list_dir, read_json, write_document


class ModelRegistry:
    """A directory of training runs with an append-only event log. Versions are never deleted.

    An event registers a version, promotes it to production, or both, or it records the last week
    reviewed for retraining. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def events(self) -> list[dict[str, Any]]:
        events_dir = f"{self.path}/events"
        return [
            read_json(self.spark, f"{events_dir}/{name}")
            for name in list_dir(self.spark, events_dir)
        ]

    def versions(self) -> dict[int, dict[str, Any]]:
        """Return the registration event for each version, oldest first."""
        return {
            event["version"]: event
            for event in self.events()
            if event["action"] == "register"
        }

    def in_service(self) -> int | None:
        return next(
            (
                event["version"]
                for event in reversed(self.events())
                if event["promoted"]
            ),
            None,
        )

    def reviewed_through(self) -> date:
        """Return the Monday of the last week reviewed for retraining."""
        weeks = (
            date.fromisoformat(event["week"])
            for event in self.events()
            if event["action"] == "review"
        )
        return max(weeks, default=date.min)

    def note_review(self, week: date) -> None:
        self._record({"action": "review", "week": week, "promoted": False})

    def next_version(self) -> int:
        return max(self.versions(), default=0) + 1

    def run_dir(self, version: int) -> str:
        return f"{self.path}/versions/{version:06d}"

    def model_dir(self, version: int | None = None) -> str:
        """Return the model directory for a version, defaulting to the production version."""
        version = version or self.in_service()
        if version is None:
            raise FileNotFoundError(f"no model is in service in {self.path}")
        return f"{self.run_dir(version)}/{MODEL_FOLDER}"

    def load(self, version: int | None = None) -> ChurnModel:
        return ChurnModel.load(self.spark, self.model_dir(version))

    def register(self, version: int, promoted: bool, **metadata: Any) -> None:
        """Register a completed training run and, if ``promoted``, promote it to production in the same event."""
        self._record(
            {"action": "register", "version": version, "promoted": promoted, **metadata}
        )

    def roll_back(self, version: int | None = None) -> int:
        """Roll back to ``version``, defaulting to the latest older version that was previously in production."""
        if version is None:
            promoted_versions = [
                event["version"] for event in self.events() if event["promoted"]
            ]
            version = max(
                (v for v in promoted_versions if v < promoted_versions[-1]),
                default=None,
            )
        if version not in self.versions():
            raise ValueError(f"{self.path} holds no such version to roll back to")
        self._record({"action": "roll_back", "version": version, "promoted": True})
        return version

    def _record(self, event: dict[str, Any]) -> None:
        sequence_number = len(list_dir(self.spark, f"{self.path}/events")) + 1
        write_document(
            self.spark, f"{self.path}/events/{sequence_number:08d}.json", event
        )
