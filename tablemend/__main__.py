import sys

from tablemend.cli import main

if __name__ == "__main__":
    sys.exit(main())
