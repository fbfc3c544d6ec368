"""Where the tables that tests read lie."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    """Folder of the landed tables at one scale (``sf0.001``, ``sf0.01``, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
