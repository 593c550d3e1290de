"""Folder layout of one output root: raw zone, clean table, quarantine, marts, exports."""

from __future__ import annotations

from dataclasses import dataclass

from newsgrain.schemas import MART_NAMES


@dataclass(frozen=True)
class Layout:
    """Where each stored table of a pipeline run lives under `root`."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw(self) -> str:
        return self._p("raw")

    @property
    def clean(self) -> str:
        return self._p("clean")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def stages(self) -> str:
        return self._p("_stages")

    def mart(self, name: str) -> str:
        return self._p(f"mart_{name}")

    def csv(self, name: str) -> str:
        return self._p(f"csv_{name}")

    def marts(self) -> dict[str, str]:
        return {name: self.mart(name) for name in MART_NAMES}
