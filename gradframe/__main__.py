from gradframe.cli import main

main()
