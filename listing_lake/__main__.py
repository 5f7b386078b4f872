import sys

from listing_lake.cli import main

main(sys.argv[1:])
