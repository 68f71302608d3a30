import sys

from starwake.cli import main

sys.exit(main())
