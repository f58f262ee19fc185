import sys

from starprep.cli import main

sys.exit(main())
