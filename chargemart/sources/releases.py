"""Atomic publishing of versioned sets of tables."""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import Row
from pyspark.sql.functions import desc

from chargemart.errors import NoPublishedVersionError
from chargemart.session import utc_now
from chargemart.sources.lake import Lake, create_small_df

_LOG_SCHEMA = "release_no bigint, folder string, published_at string"


@dataclass(frozen=True)
class ReleaseStore:
    """A versioned set of tables. Supports only one writer at a time.

    Each version is staged in its own folder under ``name`` and published by appending a row to the
    ``<name>_releases`` table. A job that fails or is interrupted before publishing has no effect on readers. Old
    versions are left for the storage retention policy to expire.
    """

    lake: Lake
    name: str

    @property
    def _log(self) -> str:
        return f"{self.name}_releases"

    def _version(self, folder: str) -> Lake:
        return Lake(self.lake.spark, self.lake.folder(f"{self.name}/{folder}"))

    def _newest(self) -> Row | None:
        return (
            self.lake.read_or_empty(self._log, _LOG_SCHEMA)
            .orderBy(desc("release_no"))
            .first()
        )

    def current(self) -> Lake | None:
        """Return the latest published version, or ``None`` if there is none."""
        latest_release = self._newest()
        return self._version(latest_release.folder) if latest_release else None

    def require_current(self) -> Lake:
        """Return the latest published version, or raise ``NoPublishedVersionError`` if there is none."""
        current = self.current()
        if current is None:
            raise NoPublishedVersionError(
                f"no version of {self.name} has been published in {self.lake.root}"
            )
        return current

    def draft(self) -> Lake:
        """Return an empty staging lake for the next version."""
        return self._version(uuid.uuid4().hex)

    def publish(self, staging_lake: Lake) -> None:
        """Publish ``staging_lake`` as the current version."""
        latest_release = self._newest()
        log_entry = (
            latest_release.release_no + 1 if latest_release else 1,
            posixpath.basename(staging_lake.root),
            utc_now(),
        )
        self.lake.append(
            self._log, create_small_df(self.lake.spark, [log_entry], _LOG_SCHEMA)
        )
