"""``python -m gistmill SETTINGS [--resume]``"""

import sys

from gistmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
