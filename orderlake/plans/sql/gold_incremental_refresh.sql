SELECT * FROM @gold_star_build
