"""Where the test tables lie."""

import os


def data_root() -> str:
    """Folder that holds the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]
