import sys

from reachweave.cli import main

sys.exit(main())
