import sys

from hearthlake.cli import main

sys.exit(main())
