-- The two-level category list.
SELECT categoria_principal AS main_category, subcategoria AS subcategory FROM category_list
