SELECT product_number, product_code, model_number, description FROM products
