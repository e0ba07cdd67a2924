from ambit.cli import main

main()
