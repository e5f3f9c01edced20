"""``python -m hydroframe NAME TABLES_DIR [OUTPUT_DIR]`` runs one job."""

import sys

from hydroframe.jobs import main

sys.exit(main(sys.argv[1:]))
