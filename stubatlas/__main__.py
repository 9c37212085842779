from stubatlas.cli import main

main()
