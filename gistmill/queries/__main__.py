"""``python -m gistmill.queries QUERY DATA_DIR [--output PATH] [--master MASTER]``"""

import sys

from gistmill.queries.cli import main

if __name__ == "__main__":
    sys.exit(main())
