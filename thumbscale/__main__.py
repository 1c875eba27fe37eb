from thumbscale.cli import main

main()
