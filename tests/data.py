"""Where the tests find their data."""

import os


def data_root() -> str:
    """The folder that holds the data folders, such as ``sf0.001`` and ``odd``."""
    return os.environ["TEST_DATA_DIR"]
