from courtflow.cli import main

main()
