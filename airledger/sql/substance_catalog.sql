SELECT substance, label FROM substance_cat
