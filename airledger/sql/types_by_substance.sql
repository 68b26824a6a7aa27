SELECT substance, types FROM types
