"""Given names by script and gender, and a pattern that finds them.

Names that are more often an ordinary word or a place (Will, May, Paris) are
left out, as most of their finds would be no person.
"""

from __future__ import annotations

from collections.abc import Iterable

GIVEN_NAMES = (
    # English, French, German, Spanish and neighbours
    """Abigail Adelaide Adela Adele Adèle Adriana Agatha Agathe Agnes Agnès Aisha Alejandra Alexandra Alexis Alice Alicia Alina Aline Alison Allison Alma Amanda
    Amber Amelia Amélie Amina Amy Ana Anaïs Andrea Andrée Angela Angelika Angelina Ángela Ángeles Anita Anja Anke Ann Anna Annabelle Anne Annette Annie Annika
    Antje Antoinette Antonia Araceli Ariane Arlene Astrid Audrey Aurélie Aurora Ava Ayşe Barbara Bárbara Beate Beatrice Béatrice Beatriz Becky Begoña Belén
    Bernadette Bernice Bertha Beth Bethany Betty Beverly Bianca Birgit Blanca Bonnie Brenda Bridget Brigitte Britta Brittany Camila Camille Candice Carina Carine
    Carla Carlota Carmen Carol Carole Caroline Carolyn Carrie Cassandra Catalina Catherine Cathy Cécile Cecilia Céline Chantal Charlene Charlotte Cheryl Chloe
    Chloé Christa Christelle Christiane Christina Christine Cindy Claire Clara Clarissa Claudia Claudine Clémence Colette Colleen Concepción Connie Consuelo
    Corinna Corinne Cornelia Cristina Crystal Cynthia Dagmar Daniela Danielle Daphne Deborah Debra Delphine Denise Diana Diane Dolores Dominique Donna Dora
    Doreen Doris Dorothea Dorothée Dorothy Edith Édith Eileen Elaine Eleanor Elena Eléonore Elfriede Elisa Elisabeth Élisabeth Elise Élise Eliza Elizabeth Elke
    Ella Ellen Elodie Élodie Elsa Elsbeth Elvira Emilia Emilie Émilie Emily Emma Encarnación Erica Erika Erin Esmeralda Esperanza Estelle Esther Ethel Eugenia
    Eugénie Eva Eve Evelyn Fabienne Fatima Fátima Felicia Felicitas Fernanda Fiona Françoise Franziska Frida Friederike Gabriela Gabriele Gabrielle Gail Geneviève
    Geraldine Gerda Gertrud Gertrude Ghislaine Gisela Giulia Gladys Gloria Grace Greta Gretchen Guadalupe Gudrun Gwendolyn Hanna Hannah Hannelore Harriet Hazel
    Heather Hedwig Heidi Heike Helen Helena Helene Hélène Helga Henriette Hilary Hilda Hildegard Holly Ida Ilse Imke Ines Inés Inès Inge Ingeborg Ingrid Inmaculada
    Irene Irène Irma Irmgard Isabel Isabella Isabelle Jackie Jacqueline Jana Jane Janet Janice Janine Jasmin Jasmine Jean Jeanette Jeanne Jennifer Jenny Jessica
    Jill Joan Joanna Joanne Jocelyne Johanna Josefa Josefina Joséphine Josephine Joyce Juana Juanita Judith Judy Julia Juliane Julie Juliet Juliette Justine Jutta
    Karen Karin Karina Karla Karoline Katarina Katharina Katherine Kathleen Kathrin Kathryn Kathy Katie Katja Katrin Kelly Kerstin Kimberly Kirsten Kristen Kristin
    Kristina Laetitia Laura Laure Laurence Lauren Lea Léa Leah Leila Lena Leonie Leonor Leticia Lieselotte Lilian Lillian Lina Linda Lisa Liselotte Lois Lorena Loretta
    Lori Lorraine Louise Lourdes Lucia Lucía Lucie Lucille Lucy Luise Luisa Luz Lydia Lynn Madeleine Magali Magdalena Maite Manon Manuela Marcela Marcelle Margaret
    Margarete Margarita Margit Margot Marguerite María Maria Mariana Marianne Marie Marilyn Marina Marion Marisa Marisol Marjorie Marlene Marlies Marta Martha Martina
    Martine Mary Mathilde Matilda Maureen Maxine Megan Melanie Mélanie Melissa Mercedes Meredith Mia Michaela Michele Michèle Michelle Mildred Mireille Miriam Molly
    Monica Mónica Monika Monique Montserrat Muriel Myriam Nadia Nadine Nancy Naomi Natalia Natalie Nathalie Nicole Nina Noelia Noémie Nora Norma Nuria Océane Odette
    Odile Olga Olivia Pamela Pascale Patricia Patrizia Paula Paulette Pauline Peggy Penelope Petra Phyllis Pilar Priscilla Rachel Ramona Raquel Rebecca Rebekka
    Regina Regine Reina Renate Renée Rita Roberta Rocío Romy Rosa Rosalie Rosalind Rosario Rosemarie Rosemary Rosie Roxanne Ruth Sabine Sabrina Sally Samantha Sandra
    Sandrine Sandy Sara Sarah Selina Shannon Sharon Sheila Shirley Sibylle Sigrid Silke Silvia Simone Sofia Sofía Solange Soledad Sonia Sonja Sophia Sophie Stacy
    Stefanie Stella Stephanie Stéphanie Sue Susan Susana Susanna Susanne Suzanne Svenja Svetlana Sybille Sylvia Sylvie Tamara Tammy Tania Tanja Tara Tatiana Teresa
    Theresa Thérèse Tiffany Tina Tracy Trinidad Trudy Ulrike Ursula Uta Ute Valentina Valeria Valerie Valérie Vanessa Vera Verena Verónica Veronica Veronika Véronique
    Vicki Victoire Victoria Violeta Virginie Viviane Vivian Waltraud Wanda Wendy Wilhelmine Wilma Ximena Yasmin Yesenia Yolanda Yvette Yvonne Zoe Zoé""",
    """Aaron Abdul Abraham Achim Adam Adolf Adrian Adrián Adrien Ahmed Alain Alan Albert Alberto Albrecht Alejandro Alex Alexander Alexandre Alexis Alfonso Alfred
    Alfredo Ali Allan Allen Álvaro Alvin Amadeus Andre André Andreas Andrés Andrew Andy Ángel Anselm Anthony Antoine Anton Antonio Armand Armando Armin Arnaud Arnold
    Arthur Arturo Aurélien Axel Barry Bastian Bastien Ben Benedikt Benjamin Benjamín Benoît Bernard Bernardo Bernd Bernhard Bernie Bertrand Bill Billy Björn Bob Bobby
    Boris Brad Bradley Brandon Brendan Brent Brett Brian Bruce Bruno Bryan Burkhard Calvin Cameron Carl Carlos Carsten Cecil Cédric César Charles Charlie Chris
    Christian Christophe Christopher Christoph Clarence Claude Claus Clemens Clément Clifford Clint Colin Connor Conrad Corentin Craig Cristian Cristóbal Curtis Cyril
    Dale Damian Damien Dan Daniel Danny Darren Darryl Dave David Denis Dennis Derek Detlef Didier Diego Dieter Dietmar Dietrich Dirk Dmitri Domingo Dominic Dominik Don
    Donald Douglas Duncan Dustin Dylan Earl Eberhard Eckhard Eddie Edgar Édouard Eduard Eduardo Edmund Edward Edwin Egon Elias Elijah Elmar Emanuel Emil Émile Emilio
    Emmanuel Enrico Enrique Eric Éric Erich Erik Ernest Ernesto Ernst Erwin Esteban Ethan Étienne Etienne Eugen Eugene Eugène Evan Fabian Fabián Fabien Fabio Fabrice
    Felipe Felix Félix Ferdinand Fernand Fernando Florent Florian Floyd Francesco Francis Francisco Franck François Frank Franz Fred Frederic Frédéric Frederick Friedrich
    Fritz Gabriel Gaël Gary Gaston Gautier Geoffrey Georg George Georges Gerald Gérald Gerard Gérard Gerardo Gerd Gerhard Germán Gilbert Gilberto Gilles Giovanni
    Giuseppe Glenn Gonzalo Gordon Gottfried Greg Gregor Gregorio Gregory Grégory Guido Guillaume Guillermo Günter Günther Gunther Gustav Gustave Gustavo Guy Hans Harald
    Harold Harry Harvey Hartmut Hassan Hector Héctor Heiko Heiner Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert Heribert Hermann Hernán Hervé Holger Horst Howard
    Hubert Hugh Hugo Ian Ibrahim Ignacio Igor Ingo Isaac Isidro Ismael Iván Ivan Jack Jacob Jacques Jaime Jake Jakob James Jamie Jan Jared Jason Javier Jay Jean Jeff
    Jeffrey Jens Jeremy Jérémy Jérôme Jerome Jerry Jesse Jim Jimmy Joachim Joaquín Jochen Joe Joel Joël Johann Johannes John Johnny Jon Jonas Jonathan Jörg Jorge Jose José
    Josef Joseph Joshua Josué Juan Juergen Jules Julian Julián Julien Julio Jürgen Justin Kai Karim Karl Karsten Keith Ken Kenneth Kevin Klaus Konrad Konstantin Kurt Kyle
    Lance Larry Lars Laurent Lawrence Lee Leo Léo Leon León Leonard Leonardo Leonhard Leopold Leroy Leslie Lewis Liam Lionel Lloyd Loïc Lorenz Lorenzo Lothar Louis Luc Luca
    Lucas Lucien Ludovic Ludwig Luis Lukas Luke Lutz Maik Malcolm Manfred Manuel Marc Marcel Marcelo Marco Marcos Marcus Mariano Mario Marius Mark Marko Markus Martin Martín
    Marvin Mateo Mathias Mathieu Mathis Matt Matteo Matthew Matthias Matthieu Maurice Mauricio Max Maxime Maximilian Melvin Michael Michel Miguel Mike Milton Mitchell Mohamed
    Mohammed Moritz Morris Muhammad Mustafa Nathan Nathaniel Neil Nicholas Nick Nico Nicolas Nicolás Niels Niklas Nikolaus Nils Noah Noël Norbert Norman Octavio Olaf Oliver
    Olivier Omar Orlando Oscar Óscar Oskar Oswald Otto Pablo Pascal Patrice Patricio Patrick Patrik Paul Pedro Peter Philip Philipp Philippe Phillip Pierre Pierrick Quentin
    Rafael Rainer Ralf Ralph Ramiro Ramón Randall Randy Raoul Raphael Raphaël Raúl Ray Raymond Reiner Reinhard Reinhold Rémi Rémy René Rene Ricardo Richard Rick Robert
    Roberto Robin Rodney Rodolphe Rodolfo Rodrigo Roger Roland Rolf Romain Roman Romain Ron Ronald Ronny Rubén Rüdiger Rudi Rudolf Russell Ryan Salvador Sam Samuel Sascha Scott
    Sean Sebastian Sebastián Sébastien Serge Sergio Seth Shane Shawn Siegfried Sigmund Simon Simón Stanley Stefan Stephan Stéphane Stephen Steve Steven Stuart Sven Sylvain Tobias
    Ted Terry Theo Théo Theodor Theodore Thibault Thierry Thomas Thorsten Till Tim Timothy Timo Todd Tom Tomás Tommy Tony Torsten Travis Tristan Troy Udo Ulf Ulrich Uwe
    Valentin Valentín Vernon Vicente Victor Víctor Viktor Vincent Volker Waldemar Walter Walther Warren Wayne Werner Wesley Wilfried Wilhelm Willi William Willy Winfried
    Wolfgang Wolfram Xavier Yann Yannick Yves Yvon Zachary""",
    """Алёна Александра Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Ева Евгения Екатерина Елена
    Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина
    Раиса Регина Римма Светлана София Софья Тамара Татьяна Ульяна Юлия Яна""",
    """Александр Алексей Анатолий Андрей Антон Аркадий Артём Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Глеб
    Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей
    Станислав Степан Тимофей Фёдор Эдуард Юрий Яков Ярослав""",
    "Αθηνά Αικατερίνη Αναστασία Άννα Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Ζωή Κατερίνα Κωνσταντίνα Μαρία Παναγιώτα Σοφία Χριστίνα",
    "Αθανάσιος Αλέξανδρος Ανδρέας Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Ιωάννης Κώστας Κωνσταντίνος Μιχάλης Νίκος Νικόλαος Παναγιώτης Πέτρος Σπύρος Χρήστος",
)

# A second family name, as Spanish names have, is told from the next word by these.
SECOND_FAMILY_NAMES = """Aguilar Alonso Blanco Cabrera Calvo Campos Cano Castillo Castro Cortés Cruz Delgado Díaz Flores Fuentes Gallego García Garrido Gil Guerrero Herrera Iglesias
    León Lozano Marín Martín Medina Molina Morales Moreno Navarro Nieto Ortega Ortiz Peña Prieto Ramos Reyes Rivera Romero Rubio Ruiz Santana Santos Sanz Serrano Soto Suárez Torres Vargas
    Vega Vidal Álvarez Domínguez Fernández Giménez Gómez González Gutiérrez Hernández Jiménez López Martínez Méndez Muñoz Núñez Pérez Ramírez Rodríguez Sánchez Vázquez"""


def any_of(words: Iterable[str]) -> str:
    """A pattern for these words that looks at each letter once, however many words there are."""
    tree: dict = {}
    for word in words:
        node = tree
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = {}

    def pattern(node: dict) -> str:
        parts = [letter + pattern(below) for letter, below in node.items() if letter]
        if not parts:
            return ""
        joined = parts[0] if len(parts) == 1 and "" not in node else f"(?:{'|'.join(parts)})"
        return joined + "?" * ("" in node)

    return pattern(tree)
