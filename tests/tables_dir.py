"""Where the test tables lie."""

import os


def data_dir(sf: str) -> str:
    """Folder of the test tables at scale ``sf`` (or 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
