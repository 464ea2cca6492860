"""Entry point for ``python -m deskpulse``."""

import sys

from deskpulse.cli import main

sys.exit(main())
