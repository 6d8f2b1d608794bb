from tripflow.cli import main

main()
