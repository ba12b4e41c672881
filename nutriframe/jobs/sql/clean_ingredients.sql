SELECT fdc_id,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(ingredients, ''),
         'INGREDIENTS*: ', '', 'gi'), 'INGREDIENTS: ', '', 'gi'), 'INGREDIENT: ', '', 'gi'),
         'MADE FROM: ', '', 'gi') AS ingredients
FROM branded_food
