from rotaledger.cli import main

main()
